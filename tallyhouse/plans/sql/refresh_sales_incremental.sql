SELECT order_month,
    count(*) FILTER (greatest(dv_load_timestamp, order_stamp) < '2024-07-01') AS lines_before,
    count(*) AS lines_after, count(DISTINCT order_id) AS order_count,
    lines_after > lines_before AS rewritten
FROM sales_lines
GROUP BY order_month
