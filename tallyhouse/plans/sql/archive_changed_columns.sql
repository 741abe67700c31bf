WITH compared AS (
    SELECT a.order_id, a.dv_load_timestamp, s.order_id IS NULL AS unstaged,
        s.order_status AS staged_status, a.order_status AS archived_status,
        list_filter([
            if(a.user_name IS DISTINCT FROM s.user_name, 'user_name', NULL),
            if(a.order_status IS DISTINCT FROM s.order_status, 'order_status', NULL),
            if(a.order_date IS DISTINCT FROM s.order_date, 'order_date', NULL),
            if(a.order_approved_date IS DISTINCT FROM s.order_approved_date,
                'order_approved_date', NULL),
            if(a.pickup_date IS DISTINCT FROM s.pickup_date, 'pickup_date', NULL),
            if(a.delivered_date IS DISTINCT FROM s.delivered_date, 'delivered_date', NULL),
            if(a.estimated_time_delivery IS DISTINCT FROM s.estimated_time_delivery,
                'estimated_time_delivery', NULL)
        ], lambda name: name IS NOT NULL AND s.order_id IS NOT NULL) AS changed_columns
    FROM order_archive AS a LEFT JOIN stage_orders AS s ON a.order_id = s.order_id
)
SELECT order_id, dv_load_timestamp,
    if(unstaged, 'unstaged', if(changed_columns = [], 'duplicate', 'collision')) AS kind,
    changed_columns, staged_status, archived_status
FROM compared
