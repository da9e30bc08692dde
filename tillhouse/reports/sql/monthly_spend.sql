-- uses: loaded_marketing_spend
SELECT lead_source, date_trunc('month', spend_date)::DATE AS month_start, sum(spend_eur) AS spend
FROM (SELECT DISTINCT * FROM loaded_marketing_spend WHERE spend_date IS NOT NULL AND spend_eur IS NOT NULL)
GROUP BY ALL
