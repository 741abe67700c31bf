WITH counted(table_name, row_count, orphan_rows) AS (
    SELECT 'Dim_User', count(*), 0 FROM stage_users
    UNION ALL SELECT 'Dim_Seller', count(*), 0 FROM stage_sellers
    UNION ALL SELECT 'Dim_Product', count(*), 0 FROM stage_products
    UNION ALL SELECT 'Dim_Order', count(*), 0 FROM dated_orders
    UNION ALL SELECT 'Dim_Time', count(*), 0 FROM calendar_days
    UNION ALL SELECT 'Fact_Payment', count(*), 0 FROM stage_payments
    UNION ALL SELECT 'Fact_Feedback', count(*), 0 FROM answered_forms
    UNION ALL SELECT 'Fact_SalesLineItem', count(*), count(*) FILTER (
        (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM stage_products))
        OR (user_name IS NOT NULL AND user_name NOT IN (SELECT user_name FROM stage_users))
        OR (seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM stage_sellers))
    ) FROM sales_lines
)
SELECT *, orphan_rows = 0 AS keys_valid FROM counted
