-- uses: na_tokens
SELECT
    campaign_id,
    spend_date,
    CASE WHEN lead_source NOT IN (FROM na_tokens) THEN lead_source END AS lead_source,
    spend_eur,
    impressions
FROM marketing_spend
