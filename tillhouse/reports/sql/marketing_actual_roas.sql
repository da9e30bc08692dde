-- uses: ordered_sales, monthly_spend
SELECT
    coalesce(s.lead_source, m.lead_source) AS lead_source,
    coalesce(s.month_start, m.month_start) AS month_start,
    coalesce(revenue, 0)::DOUBLE AS revenue_eur,
    coalesce(spend, 0)::DOUBLE AS spend_eur,
    coalesce(customers, 0) AS unique_customers,
    spend_eur / customers AS cac_eur,
    CASE WHEN spend > 0 THEN revenue_eur / spend_eur END AS roas
FROM (
    SELECT lead_source, month_start, sum(revenue) AS revenue, count(DISTINCT [customer_ref]) AS customers
    FROM ordered_sales GROUP BY ALL
) s
FULL JOIN monthly_spend m ON s.lead_source IS NOT DISTINCT FROM m.lead_source AND s.month_start = m.month_start
