WITH days AS (
    SELECT unnest(generate_series(min(ordered_at)::DATE, max(ordered_at), INTERVAL 1 DAY))::DATE
        AS order_day
    FROM dated_orders
), counted AS (
    SELECT order_day, count(order_id) AS order_count
    FROM days LEFT JOIN dated_orders ON order_day = ordered_at::DATE
    GROUP BY order_day
)
SELECT *, if(count(*) OVER recent = 28, avg(order_count) OVER recent, NULL) AS baseline,
    coalesce(baseline > 0 AND order_count * 14 > sum(order_count) OVER recent, false) AS spike
FROM counted
WINDOW recent AS (ORDER BY order_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
