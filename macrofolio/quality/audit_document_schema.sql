-- uses: document_fields
WITH expected AS (
    SELECT DISTINCT record_id, emitted_at, true AS declared, unnest([
        'oper_num', 'oper_nm', 'apprvl_dt', 'sign_dt', 'cntry_cd', 'cntry_nm', 'publc_sts_nm',
        'sector_nm', 'subsector_nm', 'opertyp_nm', 'orig_apprvd_useq_amnt', 'totl_cost_orig',
        'loc_cntrprt', 'envmntl_clssfctn_cd', 'sts_cd'
    ]) AS field
    FROM document_fields
),
typed AS (
    SELECT field, emitted_at, declared, CASE
        WHEN kind IS NULL THEN 'missing'
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(kind)
        ELSE 'number'
    END AS json_type
    FROM document_fields
    FULL JOIN expected USING (record_id, emitted_at, field)
    WHERE field IS NOT NULL
)
SELECT field, json_type, count(*) AS documents, min(emitted_at) AS first_seen, CASE
    WHEN declared IS NULL THEN 'unexpected_field'
    WHEN json_type IN ('number', 'boolean', 'object', 'array') THEN 'wrong_type'
    ELSE 'ok'
END AS verdict
FROM typed
GROUP BY field, json_type, declared
