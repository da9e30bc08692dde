-- uses: revenue_uplift
WITH sources AS (FROM marketing_attribution JOIN revenue_uplift USING (lead_source))
SELECT
    false AS is_total, lead_source, revenue_eur, orders, unique_customers, simulated_spend_eur, uplift_15pct_eur,
    incremental_eur
FROM sources
UNION ALL
SELECT
    true,
    NULL,
    coalesce(sum(revenue_eur::DECIMAL(24, 2)), 0)::DOUBLE,
    coalesce(sum(orders), 0)::BIGINT,
    (SELECT count(DISTINCT [customer_ref]) FROM silver_sales WHERE lead_source IS NOT NULL),
    coalesce(sum(simulated_spend_eur::DECIMAL(24, 2)), 0)::DOUBLE,
    coalesce(sum(uplift_15pct_eur::DECIMAL(24, 2)), 0)::DOUBLE,
    coalesce(sum(uplift_15pct_eur::DECIMAL(24, 2) - revenue_eur::DECIMAL(24, 2)), 0)::DOUBLE
FROM sources
