-- uses: judged_projects
WITH lost AS (
    SELECT *, regexp_replace(replace(totl_cost_orig, ' ', ''), '^US\$', '') AS bare
    FROM judged_projects
    WHERE staged.total_cost_usd IS NULL
)
SELECT
    oper_num,
    totl_cost_orig,
    try_cast(translate(regexp_replace(bare, '[.,](\d\d?)$', '#\1'), '#.,', '.') AS DOUBLE)
        AS recovered_cost_usd,
    staged.loaded_at
FROM lost
WHERE regexp_full_match(bare, '-?\d{1,3}((,\d{3})*(\.\d\d?)?|(\.\d{3})*(,\d\d?)?)')
