WITH named(table_name, member_id, Price, TimeKey) AS (
    SELECT 'Dim_Product', ProductID, Price, TimeKey
    FROM sales_fact ANTI JOIN stage_products ON ProductID = product_id
    UNION ALL SELECT 'Dim_User', UserID, Price, TimeKey
    FROM sales_fact ANTI JOIN stage_users ON UserID = user_name
    UNION ALL SELECT 'Dim_Seller', SellerID, Price, TimeKey
    FROM sales_fact ANTI JOIN stage_sellers ON SellerID = seller_id
)
SELECT table_name, member_id, count(*) AS line_count,
    coalesce(sum(Price), 0)::DECIMAL(20, 2) AS revenue, min(TimeKey) AS first_time_key
FROM named WHERE member_id IS NOT NULL GROUP BY 1, 2
