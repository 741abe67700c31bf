WITH all_copies AS (
    SELECT *, [user_name, order_status, order_date, order_approved_date, pickup_date,
        delivered_date, estimated_time_delivery] AS content
    FROM (SELECT *, 0 AS source FROM stage_orders UNION ALL SELECT *, 1 FROM order_archive)
), marked AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER in_order AS opens
    FROM all_copies
    WINDOW in_order AS (PARTITION BY order_id ORDER BY dv_load_timestamp, source)
), numbered AS (
    SELECT *, (sum(opens::INT) OVER in_order)::INT AS version_no
    FROM marked
    WINDOW in_order AS (PARTITION BY order_id ORDER BY dv_load_timestamp, source)
)
SELECT order_id, version_no, order_status, min(dv_load_timestamp) AS valid_from,
    lead(min(dv_load_timestamp)) OVER (PARTITION BY order_id ORDER BY version_no) AS valid_to,
    count(*) AS copies
FROM numbered
GROUP BY order_id, version_no, order_status
