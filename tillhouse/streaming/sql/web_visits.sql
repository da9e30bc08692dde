-- uses: loaded_web_traffic
WITH hits AS (
    SELECT *, epoch_us(hit_at) - lag(epoch_us(hit_at)) OVER (PARTITION BY visitor_id ORDER BY hit_at) AS pause
    FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM loaded_web_traffic)
    WHERE visitor_id IS NOT NULL AND hit_at IS NOT NULL
)
SELECT
    visitor_id,
    min(hit_at) AS first_hit_at,
    max(hit_at) AS last_hit_at,
    count(*) AS hits,
    count(*) FILTER (hit_type = 'purchase') > 0 AS converted,
    first(lead_source ORDER BY hit_at, lead_source) FILTER (lead_source IS NOT NULL) AS lead_source
FROM (SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY visitor_id ORDER BY hit_at) AS visit FROM hits)
GROUP BY visitor_id, visit
