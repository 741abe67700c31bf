WITH latest AS (
    SELECT * FROM order_archive
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY dv_load_timestamp DESC) = 1
), applied AS (
    SELECT a.*, if(s.order_id IS NULL, 'inserted', 'updated') AS action
    FROM latest AS a LEFT JOIN stage_orders AS s ON a.order_id = s.order_id
    WHERE s.order_id IS NULL OR (
        a.dv_load_timestamp > s.dv_load_timestamp
        AND [a.user_name, a.order_status, a.order_date, a.order_approved_date, a.pickup_date,
            a.delivered_date, a.estimated_time_delivery]
        IS DISTINCT FROM [s.user_name, s.order_status, s.order_date, s.order_approved_date,
            s.pickup_date, s.delivered_date, s.estimated_time_delivery]
    )
)
SELECT * FROM applied
UNION ALL
SELECT *, 'unchanged' FROM stage_orders ANTI JOIN applied USING (order_id)
