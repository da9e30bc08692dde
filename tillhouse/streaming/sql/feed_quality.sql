-- uses: parsed_versions
SELECT
    arrival_date,
    count(*) AS raw_rows,
    count(*) - count(transaction_id) AS missing_ids,
    count(*) - count(valid_day) AS invalid_dates,
    count(*) FILTER (arrival_date - valid_day > 2) AS late_rows,
    count(*) - count(*) FILTER (postal_number BETWEEN 1000 AND 99999) AS invalid_postal,
    count(discount_code) FILTER (discount_rate = 0) AS invalid_discounts,
    count(*) - count(units + price) AS unpriced_rows
FROM (SELECT *, make_timestamp(epoch_us(received_at))::DATE AS arrival_date FROM parsed_versions)
GROUP BY arrival_date
