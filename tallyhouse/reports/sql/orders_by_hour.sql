SELECT hour(ordered_at)::INT AS order_hour, count(*) AS order_count,
    ((count(*) * 100000 // sum(count(*)) OVER () + 5) // 10 * 0.01)::DECIMAL(5, 2) AS percentage,
    order_hour >= 10 AND order_hour < 22 AS busy_hours
FROM dated_orders
GROUP BY 1
