-- uses: document_fields
SELECT * EXCLUDE (emitted_at), emitted_at AS _airbyte_extracted_at
FROM document_fields
PIVOT (
    first(content) FOR field IN (
        'oper_num', 'oper_nm', 'apprvl_dt', 'sign_dt', 'cntry_cd', 'cntry_nm', 'publc_sts_nm',
        'sector_nm', 'subsector_nm', 'opertyp_nm', 'orig_apprvd_useq_amnt', 'totl_cost_orig',
        'loc_cntrprt', 'envmntl_clssfctn_cd', 'sts_cd'
    )
    GROUP BY record_id, emitted_at
)
