-- uses: na_tokens
SELECT
    CASE WHEN transaction_id NOT IN (FROM na_tokens) THEN transaction_id END AS transaction_id,
    CASE WHEN sale_date NOT IN (FROM na_tokens) THEN sale_date END AS sale_date,
    received_at,
    CASE WHEN customer_ref NOT IN (FROM na_tokens) THEN customer_ref END AS customer_ref,
    CASE WHEN product_sku NOT IN (FROM na_tokens) THEN product_sku END AS product_sku,
    CASE WHEN store_code NOT IN (FROM na_tokens) THEN store_code END AS store_code,
    CASE WHEN shipping_id NOT IN (FROM na_tokens) THEN shipping_id END AS shipping_id,
    CASE WHEN quantity NOT IN (FROM na_tokens) THEN quantity END AS quantity,
    CASE WHEN unit_price_eur NOT IN (FROM na_tokens) THEN unit_price_eur END AS unit_price_eur,
    CASE WHEN discount_code NOT IN (FROM na_tokens) THEN discount_code END AS discount_code,
    CASE WHEN tax_rate_mwst NOT IN (FROM na_tokens) THEN tax_rate_mwst END AS tax_rate_mwst,
    CASE WHEN channel NOT IN (FROM na_tokens) THEN channel END AS channel,
    CASE WHEN payment_method NOT IN (FROM na_tokens) THEN payment_method END AS payment_method,
    CASE WHEN lead_source NOT IN (FROM na_tokens) THEN lead_source END AS lead_source,
    CASE WHEN return_status NOT IN (FROM na_tokens) THEN return_status END AS return_status,
    CASE WHEN is_wholesale NOT IN (FROM na_tokens) THEN is_wholesale END AS is_wholesale,
    CASE WHEN postal_code NOT IN (FROM na_tokens) THEN postal_code END AS postal_code,
    CASE WHEN city NOT IN (FROM na_tokens) THEN city END AS city,
    CASE WHEN state_name NOT IN (FROM na_tokens) THEN state_name END AS state_name,
    CASE WHEN regional_manager NOT IN (FROM na_tokens) THEN regional_manager END AS regional_manager,
    customer_feedback,
    processing_time_days,
    CASE WHEN internal_note NOT IN (FROM na_tokens) THEN internal_note END AS internal_note
FROM sales_master
