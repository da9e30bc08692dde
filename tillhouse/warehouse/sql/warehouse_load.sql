-- uses: silver_sales
SELECT
    transaction_id,
    reject_reason,
    CASE WHEN reject_reason IS NULL THEN quantity END::SMALLINT AS quantity,
    CASE WHEN reject_reason IS NULL THEN vat_amount END::DECIMAL(10, 2) AS vat_amount,
    CASE WHEN reject_reason IS NULL THEN revenue_eur END::DECIMAL(12, 2) AS revenue_eur
FROM (
    SELECT *, CASE
        WHEN transaction_id IS NULL THEN 'missing_id'
        WHEN quantity IS NULL THEN 'missing_quantity'
        WHEN unit_price_eur IS NULL THEN 'missing_price'
        WHEN quantity <> floor(quantity) OR quantity < -32768 OR quantity > 32767 THEN 'bad_quantity'
        WHEN abs(unit_price_eur) >= 99999999.995 OR abs(vat_amount) >= 99999999.995 THEN 'money_overflow'
        WHEN processing_time_days NOT BETWEEN -128 AND 127
            OR return_status NOT BETWEEN -128 AND 127
            OR customer_feedback NOT BETWEEN -128 AND 127 THEN 'tinyint_overflow'
    END AS reject_reason
    FROM silver_sales
)
