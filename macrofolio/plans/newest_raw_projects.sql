-- The newest raw row of each project id; ties go to the greater values.
SELECT *
FROM raw_projects
WHERE oper_num IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY oper_num
    ORDER BY
        _airbyte_extracted_at DESC, oper_nm DESC, apprvl_dt DESC, sign_dt DESC, cntry_cd DESC,
        cntry_nm DESC, publc_sts_nm DESC, sector_nm DESC, subsector_nm DESC, opertyp_nm DESC,
        orig_apprvd_useq_amnt DESC, totl_cost_orig DESC, loc_cntrprt DESC,
        envmntl_clssfctn_cd DESC, sts_cd DESC
) = 1
