SELECT order_id, ordered_at, user_state,
    (SELECT count(*) FROM stage_order_items WHERE order_id = o.order_id) AS line_count,
    (SELECT coalesce(sum(price), 0)::BIGINT FROM stage_order_items WHERE order_id = o.order_id)
        AS revenue,
    (
        SELECT coalesce(sum(shipping_cost), 0)::BIGINT
        FROM stage_order_items WHERE order_id = o.order_id
    ) AS shipping,
    (SELECT coalesce(sum(payment_value), 0)::BIGINT FROM stage_payments WHERE order_id = o.order_id)
        AS paid,
    (
        SELECT replace(payment_type, '_', ' ') FROM stage_payments WHERE order_id = o.order_id
        ORDER BY payment_sequential LIMIT 1
    ) AS payment_type,
    (
        SELECT feedback_score FROM answered_forms WHERE order_id = o.order_id
        ORDER BY answered_at DESC, feedback_id LIMIT 1
    ) AS feedback_score
FROM dated_orders AS o LEFT JOIN user_states USING (user_name)
