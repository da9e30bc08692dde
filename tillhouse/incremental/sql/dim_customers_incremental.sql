-- uses: versions_at_close, kept_versions
WITH firsts AS (
    FROM (SELECT 1 AS load_no, * FROM versions_at_close UNION ALL SELECT 2, * FROM kept_versions)
    QUALIFY row_number() OVER (PARTITION BY customer_ref ORDER BY load_no, valid_day, transaction_id NULLS FIRST) = 1
)
SELECT
    row_number() OVER (ORDER BY load_no, valid_day, transaction_id NULLS FIRST) AS customer_key,
    customer_ref,
    city,
    CASE state_name WHEN 'NRW' THEN 'Nordrhein-Westfalen' ELSE state_name END AS state_full,
    load_no
FROM firsts
