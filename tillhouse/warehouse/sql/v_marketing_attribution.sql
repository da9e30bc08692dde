-- uses: ordered_sales
-- Five percent of a sum in cents is a twentieth, rounded here in whole numbers.
SELECT
    lead_source,
    orders,
    unique_customers,
    cents / 100 AS revenue_eur,
    sign(cents) * ((abs(cents) + 10) // 20) / 100 AS simulated_spend_eur,
    sign(cents) * ((abs(cents) + 10 * unique_customers) // (20 * unique_customers)) / 100 AS cac_eur,
    CASE WHEN cents <> 0 THEN 20::DOUBLE END AS roas
FROM (
    SELECT
        lead_source,
        count(transaction_id) AS orders,
        count(DISTINCT [customer_ref]) AS unique_customers,
        (sum(revenue) * 100)::HUGEINT AS cents
    FROM ordered_sales
    GROUP BY lead_source
)
