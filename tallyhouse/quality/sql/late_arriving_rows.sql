WITH links(table_name, parent_table, id, own_stamp, parent_stamp) AS (
    SELECT 'stage_orders', 'stage_users', user_name, c.dv_load_timestamp, p.dv_load_timestamp
    FROM stage_orders AS c LEFT JOIN stage_users AS p USING (user_name)
    UNION ALL
    SELECT 'stage_order_items', 'stage_orders', order_id, c.dv_load_timestamp, p.dv_load_timestamp
    FROM stage_order_items AS c LEFT JOIN stage_orders AS p USING (order_id)
    UNION ALL
    SELECT 'stage_order_items', 'stage_products', product_id, c.dv_load_timestamp,
        p.dv_load_timestamp
    FROM stage_order_items AS c LEFT JOIN stage_products AS p USING (product_id)
    UNION ALL
    SELECT 'stage_order_items', 'stage_sellers', seller_id, c.dv_load_timestamp, p.dv_load_timestamp
    FROM stage_order_items AS c LEFT JOIN stage_sellers AS p USING (seller_id)
    UNION ALL
    SELECT 'stage_payments', 'stage_orders', order_id, c.dv_load_timestamp, p.dv_load_timestamp
    FROM stage_payments AS c LEFT JOIN stage_orders AS p USING (order_id)
    UNION ALL
    SELECT 'stage_feedback', 'stage_orders', order_id, c.dv_load_timestamp, p.dv_load_timestamp
    FROM stage_feedback AS c LEFT JOIN stage_orders AS p USING (order_id)
), timed AS (
    SELECT *, TRY_CAST(parent_stamp[:10] AS DATE) - TRY_CAST(own_stamp[:10] AS DATE) AS wait
    FROM links
    WHERE id IS NOT NULL
)
SELECT table_name, parent_table, count(*) AS row_count,
    count(*) - count(parent_stamp) AS still_waiting, count(*) FILTER (wait > 0) AS waited,
    avg(wait) FILTER (wait > 0) AS mean_wait_days,
    (max(wait) FILTER (wait > 0))::INT AS max_wait_days
FROM timed
GROUP BY table_name, parent_table
