WITH steps AS (
    SELECT order_month, unnest(['approval', 'handling', 'transit']) AS step, unnest([
        date_diff('minute', ordered_at, approved_at),
        date_diff('minute', approved_at, picked_up_at),
        date_diff('minute', picked_up_at, delivered_at)
    ]) AS duration
    FROM dated_orders
)
SELECT order_month, step, count(*) FILTER (duration >= 0) AS measured,
    count(*) FILTER (duration < 0) AS backwards, count(*) FILTER (duration IS NULL) AS unmeasured,
    avg(duration) FILTER (duration >= 0) AS mean_minutes,
    median(duration::DOUBLE) FILTER (duration >= 0) AS median_minutes
FROM steps
GROUP BY order_month, step
