-- Every raw project row with its staged values as "staged", and the reason if staging drops it.
-- uses: parse_numbers, parse_dates, harmonize_country_codes
SELECT
    raw.*,
    CASE
        WHEN cntry_cd IS NULL
            OR regexp_full_match(upper(cntry_cd), '\p{Zs}*(NULL|NA|CNTRY_CD)?\p{Zs}*') THEN 'code'
        WHEN total.number IS NULL THEN 'value'
    END AS reason,
    {
        project_id: oper_num,
        project_name: oper_nm,
        approval_year: if(
            contains(apprvl_dt, '/'),
            ifnull(string_split(apprvl_dt, '/')[3], ''),
            year(approval.parsed)::VARCHAR
        ),
        approval_date: approval.parsed,
        signature_date: signature.parsed,
        country_code: country.country_code,
        country_name: ifnull(country.country_name, cntry_nm),
        status: publc_sts_nm,
        sector: sector_nm,
        subsector: subsector_nm,
        operation_type: opertyp_nm,
        amount_approved_usd: approved.number,
        total_cost_usd: total.number,
        local_counterpart_usd: counterpart.number,
        environmental_category: envmntl_clssfctn_cd,
        status_code: sts_cd,
        loaded_at: _airbyte_extracted_at
    } AS staged
FROM raw_projects raw
LEFT JOIN harmonize_country_codes country
    ON country.source = 'raw_projects' AND country.raw_code = cntry_cd
LEFT JOIN parse_dates approval
    ON approval.column_name = 'apprvl_dt' AND approval.raw_text = apprvl_dt
LEFT JOIN parse_dates signature
    ON signature.column_name = 'sign_dt' AND signature.raw_text = sign_dt
LEFT JOIN parse_numbers approved
    ON approved.column_name = 'orig_apprvd_useq_amnt' AND approved.raw_text = orig_apprvd_useq_amnt
LEFT JOIN parse_numbers total
    ON total.column_name = 'totl_cost_orig' AND total.raw_text = totl_cost_orig
LEFT JOIN parse_numbers counterpart
    ON counterpart.column_name = 'loc_cntrprt' AND counterpart.raw_text = loc_cntrprt
