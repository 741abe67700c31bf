WITH timed AS (
    SELECT *, delivered_at::DATE - promised_at::DATE AS days_late
    FROM delivered_orders LEFT JOIN user_states USING (user_name)
)
SELECT user_state, count(*) AS deliveries,
    avg(date_diff('minute', ordered_at, delivered_at)) / 1440 AS mean_days,
    count(promised_at) AS estimated, count(*) FILTER (days_late > 0) AS late,
    late / nullif(estimated, 0) AS late_share,
    avg(days_late) FILTER (days_late > 0) AS mean_days_late
FROM timed
GROUP BY user_state
