-- The size of each table of an intact star.
-- uses: dim_users, dim_restaurants, dim_timestamps, dim_products, dim_couriers, dim_orders
-- uses: fct_deliveries, fct_product_sales
SELECT *, row_count AS distinct_ids, 0::BIGINT AS orphan_rows
FROM (
    SELECT 'dim_users' AS table_name, count(*) AS row_count FROM dim_users
    UNION ALL SELECT 'dim_restaurants', count(*) FROM dim_restaurants
    UNION ALL SELECT 'dim_timestamps', count(*) FROM dim_timestamps
    UNION ALL SELECT 'dim_products', count(*) FROM dim_products
    UNION ALL SELECT 'dim_couriers', count(*) FROM dim_couriers
    UNION ALL SELECT 'dim_orders', count(*) FROM dim_orders
    UNION ALL SELECT 'fct_deliveries', count(*) FROM fct_deliveries
    UNION ALL SELECT 'fct_product_sales', count(*) FROM fct_product_sales
)
