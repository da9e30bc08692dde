-- uses: ordered_sales
WITH sales AS (
    SELECT *, min(month_start) OVER (PARTITION BY customer_ref) AS cohort_month
    FROM ordered_sales
    WHERE customer_ref IS NOT NULL
), ages AS (
    SELECT
        cohort_month,
        date_diff('month', cohort_month, month_start)::INTEGER AS age_months,
        count(DISTINCT customer_ref) AS active_customers,
        coalesce(sum(revenue), 0) AS revenue
    FROM sales
    GROUP BY ALL
)
SELECT
    cohort_month,
    age_months,
    cohort_size,
    active_customers,
    revenue::DOUBLE AS revenue_eur,
    sum(revenue) OVER (PARTITION BY cohort_month ORDER BY age_months) / cohort_size AS cumulative_clv_eur
FROM ages
JOIN (SELECT cohort_month, count(DISTINCT customer_ref) AS cohort_size FROM sales GROUP BY 1) USING (cohort_month)
