-- uses: kpi_summary
WITH topics(topic, numerator, denominator) AS (
    SELECT 'oos_risk', oos_skus, active_skus FROM kpi_summary
    UNION ALL SELECT 'processing_delay', p90_alerts, total_orders FROM kpi_summary
    UNION ALL SELECT 'returns', coalesce(sum(return_status), 0)::BIGINT, count(*) FROM silver_sales
    UNION ALL SELECT 'feedback', coalesce(sum(customer_feedback), 0)::BIGINT, count(customer_feedback) FROM silver_sales
    UNION ALL SELECT 'completeness', count(*), (SELECT count(*) FROM sales_master) FROM silver_sales
)
SELECT *, numerator / nullif(denominator, 0) AS kpi_value FROM topics
