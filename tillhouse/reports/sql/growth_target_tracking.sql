-- uses: silver_sales
WITH months AS (
    SELECT
        lead_source,
        date_trunc('month', sale_date)::DATE AS month_start,
        coalesce(sum(CAST(revenue_eur AS DECIMAL(21, 2))), 0)::DOUBLE AS revenue
    FROM silver_sales
    GROUP BY ALL
), targets AS (
    SELECT
        earlier.lead_source,
        (earlier.month_start + INTERVAL 1 YEAR)::DATE AS month_start,
        coalesce(later.revenue, 0) AS revenue_eur,
        earlier.revenue AS baseline_eur,
        round_even(earlier.revenue * 1.15::DOUBLE * 100, 0) / 100 AS target_eur
    FROM months earlier
    LEFT JOIN months later
        ON later.lead_source IS NOT DISTINCT FROM earlier.lead_source
        AND later.month_start = earlier.month_start + INTERVAL 1 YEAR
)
SELECT
    *,
    CASE WHEN target_eur > 0 THEN revenue_eur / target_eur END AS attainment,
    CAST(sum(CAST(revenue_eur AS DECIMAL(24, 2)) - CAST(target_eur AS DECIMAL(24, 2))) OVER (
        PARTITION BY lead_source, year(month_start) ORDER BY month_start
    ) AS DOUBLE) AS ytd_surplus_eur
FROM targets
WHERE month_start <= (SELECT max(month_start) FROM months)
