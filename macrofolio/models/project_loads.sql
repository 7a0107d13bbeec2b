-- One staged row per project and load stamp.
-- uses: judged_projects
SELECT unnest(staged)
FROM (
    FROM judged_projects
    WHERE reason IS NULL AND oper_num IS NOT NULL AND isfinite(staged.total_cost_usd)
    QUALIFY row_number() OVER (
        PARTITION BY oper_num, _airbyte_extracted_at
        ORDER BY
            oper_nm DESC, apprvl_dt DESC, sign_dt DESC, cntry_cd DESC, cntry_nm DESC,
            publc_sts_nm DESC, sector_nm DESC, subsector_nm DESC, opertyp_nm DESC,
            orig_apprvd_useq_amnt DESC, totl_cost_orig DESC, loc_cntrprt DESC,
            envmntl_clssfctn_cd DESC, sts_cd DESC
    ) = 1
)
