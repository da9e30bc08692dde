-- uses: loaded_sales_master, kept_versions, silver_sales
SELECT
    raw_rows,
    raw_rows - records AS duplicate_rows,
    records - transactions AS superseded_rows,
    transactions - clean_rows AS invalid_date_rows,
    clean_rows,
    (SELECT count(*) FROM silver_sales WHERE postal_code_clean = 'INVALID') AS invalid_postal_rows,
    (SELECT count(discount_code) FROM kept_versions WHERE discount_rate = 0) AS invalid_discount_rows,
    (SELECT count(*) FROM silver_sales WHERE revenue_eur IS NULL) AS unpriced_rows,
    clean_rows / nullif(raw_rows, 0) AS completeness
FROM (
    SELECT
        (SELECT count(*) FROM loaded_sales_master) AS raw_rows,
        (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM loaded_sales_master)) AS records,
        (SELECT count(DISTINCT [transaction_id]) FROM loaded_sales_master) AS transactions,
        (SELECT count(*) FROM silver_sales) AS clean_rows
)
