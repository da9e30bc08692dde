-- uses: ordered_sales
SELECT
    *,
    round_even(revenue_eur * 0.05::DOUBLE * 100, 0) / 100 AS simulated_spend_eur,
    round_even(simulated_spend_eur / unique_customers * 100, 0) / 100 AS cac_eur,
    round_even(revenue_eur / nullif(simulated_spend_eur, 0) * 100, 0) / 100 AS roas
FROM (
    SELECT
        lead_source,
        coalesce(sum(revenue), 0)::DOUBLE AS revenue_eur,
        count(transaction_id) AS orders,
        count(DISTINCT [customer_ref]) AS unique_customers
    FROM ordered_sales
    WHERE lead_source IS NOT NULL
    GROUP BY lead_source
)
