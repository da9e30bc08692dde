-- uses: marketing_attribution
SELECT
    lead_source,
    revenue_eur AS baseline_revenue_eur,
    round_even(revenue_eur * 1.15::DOUBLE * 100, 0) / 100 AS uplift_15pct_eur,
    round_even(revenue_eur * 0.15::DOUBLE * 100, 0) / 100 AS incremental_eur
FROM marketing_attribution
