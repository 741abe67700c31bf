WITH spaced AS (
    SELECT user_state, row_number() OVER own AS order_no,
        date_diff('minute', lag(ordered_at) OVER own, ordered_at) / 1440 AS gap
    FROM dated_orders JOIN user_states USING (user_name)
    WINDOW own AS (PARTITION BY user_name ORDER BY ordered_at)
)
SELECT user_state, count(*) FILTER (order_no = 1) AS buyers,
    count(*) FILTER (order_no = 2) AS repeat_buyers, count(*) AS order_count,
    median(gap) AS median_gap_days
FROM spaced
GROUP BY user_state
