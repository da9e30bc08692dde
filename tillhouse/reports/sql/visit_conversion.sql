-- uses: web_visits
SELECT
    lead_source,
    date_trunc('month', make_timestamp(epoch_us(first_hit_at)))::DATE AS month_start,
    count(*) AS visits,
    count(*) FILTER (hits = 1) AS bounced_visits,
    count(*) FILTER (converted) AS converted_visits,
    avg(hits) AS avg_hits,
    avg(converted::INTEGER) AS conversion_rate
FROM web_visits
GROUP BY ALL
