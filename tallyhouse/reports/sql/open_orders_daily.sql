WITH days AS (
    SELECT unnest(
        generate_series(min(ordered_at)::DATE, max(delivered_at)::DATE, INTERVAL 1 DAY)
    )::DATE AS calendar_day
    FROM delivered_orders
), spans AS (
    SELECT ordered_at::DATE AS placed_on, delivered_at::DATE AS delivered_on,
        promised_at::DATE AS due_on
    FROM delivered_orders
)
SELECT calendar_day, count(*) FILTER (placed_on = calendar_day) AS placed,
    count(*) FILTER (delivered_on = calendar_day) AS delivered,
    count(*) FILTER (delivered_on > calendar_day) AS open_orders,
    count(*) FILTER (delivered_on > calendar_day AND due_on <= calendar_day) AS overdue_orders
FROM days LEFT JOIN spans ON calendar_day BETWEEN placed_on AND delivered_on
GROUP BY calendar_day
