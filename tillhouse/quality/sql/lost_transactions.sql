-- uses: parsed_versions
SELECT
    transaction_id,
    count(*) AS raw_rows,
    last(sale_date ORDER BY seniority) AS blocking_date,
    last(valid_day ORDER BY seniority) FILTER (valid_day IS NOT NULL) AS recovered_date,
    last(revenue_eur ORDER BY seniority) FILTER (valid_day IS NOT NULL) AS recovered_revenue_eur
FROM parsed_versions
GROUP BY transaction_id
HAVING max(seniority) FILTER (valid_day IS NOT NULL) < max(seniority)
