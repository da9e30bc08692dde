-- uses: parsed_versions
-- The winning, validly dated versions among the rows received before July 2025.
FROM parsed_versions
WHERE received_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
QUALIFY seniority = max(seniority) OVER (PARTITION BY transaction_id) AND valid_day IS NOT NULL
