SELECT 'fk_product' AS constraint_name, OrderID, LineItemNumber, ProductID AS missing_value
FROM sales_fact ANTI JOIN stage_products ON ProductID = product_id WHERE ProductID IS NOT NULL
UNION ALL
SELECT 'fk_seller', OrderID, LineItemNumber, SellerID
FROM sales_fact ANTI JOIN stage_sellers ON SellerID = seller_id WHERE SellerID IS NOT NULL
UNION ALL
SELECT 'fk_user', OrderID, LineItemNumber, UserID
FROM sales_fact ANTI JOIN stage_users ON UserID = user_name WHERE UserID IS NOT NULL
