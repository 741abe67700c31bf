SELECT date_trunc('hour', ordered_at) AS hour_start, count(*) AS order_count,
    count(DISTINCT nullif(user_name, '')) AS buyers
FROM dated_orders
GROUP BY 1
