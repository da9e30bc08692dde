-- uses: loaded_stock_levels, web_visits, marketing_actual_roas
WITH hits AS (
    SELECT h.product_sku, hit_type, make_timestamp(epoch_us(hit_at))::DATE AS hit_day, v.lead_source
    FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM loaded_web_traffic) h
    JOIN web_visits v ON h.visitor_id = v.visitor_id AND hit_at BETWEEN first_hit_at AND last_hit_at
), counts AS (
    SELECT product_sku, count_date, min(stock_on_hand) AS stock
    FROM loaded_stock_levels
    WHERE count_date IS NOT NULL AND stock_on_hand IS NOT NULL
    GROUP BY ALL
), stocked AS (
    SELECT lead_source, date_trunc('month', hit_day)::DATE AS month_start, hit_type, stock
    FROM hits ASOF JOIN counts ON hits.product_sku = counts.product_sku AND hit_day >= count_date
)
SELECT
    lead_source,
    month_start,
    count(*) FILTER (stock > 0 AND hit_type = 'view') AS views_in,
    count(*) FILTER (stock > 0 AND hit_type = 'purchase') AS purchases_in,
    count(*) FILTER (stock <= 0 AND hit_type = 'view') AS views_out,
    count(*) FILTER (stock <= 0 AND hit_type = 'purchase') AS purchases_out,
    (views_out * purchases_in - purchases_out * views_in) / nullif(views_in, 0) AS lost_purchases,
    cac_eur,
    CASE WHEN purchases_in > 0 THEN
        cac_eur * (purchases_in + purchases_out) / (purchases_in + purchases_out + lost_purchases)
    END AS cac_in_stock_eur
FROM marketing_actual_roas LEFT JOIN stocked USING (lead_source, month_start)
WHERE lead_source IS NOT NULL
GROUP BY lead_source, month_start, cac_eur
