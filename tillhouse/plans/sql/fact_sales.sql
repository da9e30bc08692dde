-- uses: silver_sales, dim_date, dim_customers, dim_products, dim_stores, dim_logistics
SELECT
    s.transaction_id, d.date_key, c.customer_key, p.product_key, t.store_key, l.logistics_key,
    s.quantity, s.unit_price_eur, s.net_price_eur, s.net_total_calc, s.vat_amount,
    s.revenue_eur AS gross_total_calc, s.revenue_eur, s.discount_rate, 0.19::DOUBLE AS tax_rate_mwst,
    s.return_status, s.is_wholesale, s.customer_feedback, s.payment_method, s.lead_source, s.channel,
    s.postal_code_clean, s.processing_time_days
FROM silver_sales s
JOIN dim_date d ON s.sale_date = d.sale_date
JOIN dim_customers c ON s.customer_ref IS NOT DISTINCT FROM c.customer_ref
JOIN dim_products p ON s.product_sku IS NOT DISTINCT FROM p.product_sku
JOIN dim_stores t ON s.store_code IS NOT DISTINCT FROM t.store_code
JOIN dim_logistics l ON s.shipping_id IS NOT DISTINCT FROM l.shipping_id
