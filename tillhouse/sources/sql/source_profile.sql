-- uses: loaded_sales_master, loaded_crm_customers, loaded_exchange_rates, loaded_stock_levels, loaded_logistics_transport, loaded_marketing_spend, loaded_product_catalog, loaded_store_metadata, loaded_web_traffic
SELECT source_table, column_name, row_count, column_count, missing_count, 0::BIGINT AS malformed_records
FROM (
    SELECT 'sales_master' AS source_table, *, 23 AS column_count
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(*) - count(COLUMNS(*)) AS '\0' FROM loaded_sales_master)
        ON * EXCLUDE (row_count) INTO NAME column_name VALUE missing_count)
    UNION ALL SELECT 'crm_customers' AS source_table, *, 9 AS column_count
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(*) - count(COLUMNS(*)) AS '\0' FROM loaded_crm_customers)
        ON * EXCLUDE (row_count) INTO NAME column_name VALUE missing_count)
    UNION ALL SELECT 'exchange_rates' AS source_table, *, 3 AS column_count
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(*) - count(COLUMNS(*)) AS '\0' FROM loaded_exchange_rates)
        ON * EXCLUDE (row_count) INTO NAME column_name VALUE missing_count)
    UNION ALL SELECT 'stock_levels' AS source_table, *, 4 AS column_count
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(*) - count(COLUMNS(*)) AS '\0' FROM loaded_stock_levels)
        ON * EXCLUDE (row_count) INTO NAME column_name VALUE missing_count)
    UNION ALL SELECT 'logistics_transport' AS source_table, *, 5 AS column_count
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(*) - count(COLUMNS(*)) AS '\0' FROM loaded_logistics_transport)
        ON * EXCLUDE (row_count) INTO NAME column_name VALUE missing_count)
    UNION ALL SELECT 'marketing_spend' AS source_table, *, 5 AS column_count
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(*) - count(COLUMNS(*)) AS '\0' FROM loaded_marketing_spend)
        ON * EXCLUDE (row_count) INTO NAME column_name VALUE missing_count)
    UNION ALL SELECT 'product_catalog' AS source_table, *, 8 AS column_count
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(*) - count(COLUMNS(*)) AS '\0' FROM loaded_product_catalog)
        ON * EXCLUDE (row_count) INTO NAME column_name VALUE missing_count)
    UNION ALL SELECT 'store_metadata' AS source_table, *, 5 AS column_count
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(*) - count(COLUMNS(*)) AS '\0' FROM loaded_store_metadata)
        ON * EXCLUDE (row_count) INTO NAME column_name VALUE missing_count)
    UNION ALL SELECT 'web_traffic' AS source_table, *, 8 AS column_count
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(*) - count(COLUMNS(*)) AS '\0' FROM loaded_web_traffic)
        ON * EXCLUDE (row_count) INTO NAME column_name VALUE missing_count)
)
