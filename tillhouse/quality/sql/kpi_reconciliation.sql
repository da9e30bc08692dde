-- uses: v_monthly_revenue, clv_cac_quadrant, inventory_resilience, logistics_alerts_p90, revenue_uplift
WITH figures(kpi, from_fact, from_mart) AS (
    SELECT 'revenue', (SELECT sum(revenue) FROM ordered_sales), (SELECT sum(revenue_eur) FROM marketing_attribution)
    UNION ALL SELECT 'monthly_revenue',
        (SELECT sum(revenue) FROM ordered_sales), (SELECT sum(revenue_eur) FROM v_monthly_revenue)
    UNION ALL SELECT 'customer_revenue',
        (SELECT sum(revenue) FROM ordered_sales), (SELECT sum(clv_eur) FROM clv_cac_quadrant)
    UNION ALL SELECT 'seo_revenue',
        (SELECT sum(revenue) FROM ordered_sales WHERE lead_source = 'SEO'),
        (SELECT sum(revenue_eur) FROM marketing_attribution WHERE lead_source = 'SEO')
    UNION ALL SELECT 'orders', (SELECT count(*) FROM fact_sales), (SELECT sum(orders) FROM marketing_attribution)
    UNION ALL SELECT 'units', (SELECT sum(quantity) FROM fact_sales), (SELECT sum(units_sold) FROM inventory_resilience)
    UNION ALL SELECT 'p90_alerts',
        (SELECT count(*) FROM fact_sales WHERE processing_time_days >= (FROM processing_p90)),
        (SELECT count(*) FROM logistics_alerts_p90)
    UNION ALL SELECT 'uplift_target',
        (SELECT sum(revenue) * 1.15 FROM ordered_sales), (SELECT sum(uplift_15pct_eur) FROM revenue_uplift)
)
SELECT
    kpi,
    coalesce(from_fact, 0)::DOUBLE AS fact_value,
    coalesce(from_mart, 0)::DOUBLE AS mart_value,
    abs(fact_value - mart_value) < 0.5 AS agrees
FROM figures
