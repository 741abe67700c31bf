SELECT order_id, order_status, delivered_date, count(*) OVER own AS copies,
    min(dv_load_timestamp) OVER own AS first_seen, max(dv_load_timestamp) OVER own AS last_seen
FROM order_archive
WINDOW own AS (PARTITION BY order_id)
QUALIFY dv_load_timestamp = last_seen
