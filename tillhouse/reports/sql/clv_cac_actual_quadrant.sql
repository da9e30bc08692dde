-- uses: ordered_sales, monthly_spend
WITH customers AS (
    SELECT
        customer_ref,
        first(lead_source ORDER BY sale_no) AS lead_source,
        min(month_start) AS cohort_month,
        coalesce(sum(revenue), 0)::DOUBLE AS clv_eur
    FROM ordered_sales
    WHERE customer_ref IS NOT NULL
    GROUP BY customer_ref
), costed AS (
    SELECT c.*, coalesce(m.spend, 0) / count(*) OVER (PARTITION BY c.lead_source, cohort_month) AS cac_eur
    FROM customers c
    LEFT JOIN monthly_spend m ON c.lead_source = m.lead_source AND c.cohort_month = m.month_start
)
SELECT *, CASE
    WHEN clv_eur >= median(clv_eur) OVER ()
        THEN CASE WHEN cac_eur <= avg(cac_eur) OVER () + 1e-9 THEN 'Star' ELSE 'Develop' END
    ELSE CASE WHEN cac_eur <= avg(cac_eur) OVER () + 1e-9 THEN 'Optimize' ELSE 'Churn' END
END AS quadrant
FROM costed
