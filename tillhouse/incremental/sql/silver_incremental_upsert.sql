-- uses: parsed_versions
-- Each quarter's table is worked out from scratch, from everything received by its end.
WITH versions AS (
    SELECT *, date_trunc('quarter', make_timestamp(epoch_us(received_at)))::DATE AS arrival FROM parsed_versions
), batches AS (
    SELECT arrival AS batch_start, count(*) AS batch_rows, row_number() OVER (ORDER BY arrival) AS batch_no
    FROM versions
    GROUP BY arrival
), tables AS (
    SELECT batch_no, transaction_id, arrival = batch_start AS fresh, revenue_eur
    FROM versions JOIN batches ON arrival <= batch_start
    QUALIFY seniority = max(seniority) OVER (PARTITION BY batch_no, transaction_id) AND valid_day IS NOT NULL
), compared AS (
    SELECT
        coalesce(later.batch_no, earlier.batch_no + 1) AS batch_no,
        earlier.batch_no IS NOT NULL AS was_there,
        later.batch_no IS NOT NULL AS is_there,
        later.fresh,
        later.revenue_eur
    FROM tables earlier
    FULL JOIN tables later
        ON later.batch_no = earlier.batch_no + 1 AND later.transaction_id IS NOT DISTINCT FROM earlier.transaction_id
)
SELECT
    batch_start,
    batch_rows,
    count(*) FILTER (is_there AND NOT was_there) AS inserted,
    count(*) FILTER (is_there AND was_there AND fresh) AS updated,
    count(*) FILTER (was_there AND NOT is_there) AS deleted,
    count(*) FILTER (is_there) AS table_rows,
    coalesce(sum(revenue_eur::DECIMAL(24, 2)), 0)::DOUBLE AS revenue_eur
FROM batches LEFT JOIN compared USING (batch_no)
GROUP BY batch_start, batch_rows
