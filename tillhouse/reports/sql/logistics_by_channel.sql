-- uses: v_logistics_alerts
SELECT channel, count(*) AS alert_count, avg(processing_time_days) AS avg_delay
FROM v_logistics_alerts
GROUP BY channel
ORDER BY alert_count DESC
