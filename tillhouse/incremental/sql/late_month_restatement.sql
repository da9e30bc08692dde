-- uses: versions_at_close, kept_versions
WITH both_states AS (
    SELECT
        *,
        count(*) OVER same_id = 1
            OR bool_or(received_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00') OVER same_id AS changed
    FROM (SELECT false AS is_after, * FROM versions_at_close UNION ALL SELECT true, * FROM kept_versions)
    WINDOW same_id AS (PARTITION BY transaction_id)
)
SELECT
    date_trunc('month', valid_day)::DATE AS month_start,
    count(*) FILTER (NOT is_after) AS orders_before,
    count(*) FILTER (is_after) AS orders_after,
    coalesce(sum(revenue_eur::DECIMAL(24, 2)) FILTER (NOT is_after), 0)::DOUBLE AS revenue_before_eur,
    coalesce(sum(revenue_eur::DECIMAL(24, 2)) FILTER (is_after), 0)::DOUBLE AS revenue_after_eur,
    count(DISTINCT [transaction_id]) FILTER (changed) AS changed_transactions,
    bool_or(changed) AS restated
FROM both_states
GROUP BY 1
