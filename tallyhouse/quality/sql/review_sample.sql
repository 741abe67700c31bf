SELECT order_id, order_status, order_date, md5('review:' || order_id) AS draw,
    count(*) OVER (PARTITION BY order_status) AS group_size,
    group_size / least(group_size, 25) AS weight
FROM stage_orders
QUALIFY row_number() OVER (PARTITION BY order_status ORDER BY draw, order_id) <= 25
