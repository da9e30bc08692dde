-- uses: loaded_web_traffic, loaded_stock_levels
WITH hits AS (
    SELECT DISTINCT * EXCLUDE (received_at), make_timestamp(epoch_us(hit_at))::DATE AS hit_day
    FROM loaded_web_traffic
    WHERE hit_at IS NOT NULL AND hit_type IN ('view', 'purchase')
), counts AS (
    SELECT product_sku, count_date, min(stock_on_hand) AS stock
    FROM loaded_stock_levels
    WHERE count_date IS NOT NULL AND stock_on_hand IS NOT NULL
    GROUP BY ALL
)
SELECT *, (views_out * purchases_in - purchases_out * views_in) / nullif(views_in, 0) AS lost_purchases
FROM (
    SELECT
        hits.product_sku,
        count(*) FILTER (stock > 0 AND hit_type = 'view') AS views_in,
        count(*) FILTER (stock > 0 AND hit_type = 'purchase') AS purchases_in,
        count(*) FILTER (stock <= 0 AND hit_type = 'view') AS views_out,
        count(*) FILTER (stock <= 0 AND hit_type = 'purchase') AS purchases_out
    FROM hits ASOF JOIN counts ON hits.product_sku = counts.product_sku AND hit_day >= count_date
    GROUP BY hits.product_sku
)
