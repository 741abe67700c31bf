WITH bad_times(table_name, row_id, written, shape) AS (
    SELECT 'stage_orders', order_id, order_date, '\d\d?/\d\d?/\d{4} \d\d?:\d\d'
    FROM order_times WHERE times[1] IS NULL
    UNION ALL
    SELECT 'stage_feedback', feedback_id,
        if(times[1] IS NULL, feedback_form_sent_date, feedback_answer_date),
        '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
    FROM form_times WHERE times[1] IS NULL OR times[2] IS NULL
)
SELECT table_name, row_id, NULL::INT AS line_number,
    CASE
        WHEN coalesce(written, '') = '' THEN 'missing'
        WHEN regexp_full_match(written, shape) THEN 'impossible'
        ELSE 'bad_shape'
    END AS reason
FROM bad_times
UNION ALL
SELECT 'stage_order_items', order_id, order_item_id,
    if(order_id IN (SELECT order_id FROM stage_orders), 'order_dropped', 'no_order')
FROM stage_order_items ANTI JOIN dated_orders USING (order_id)
