WITH cohorts AS (
    SELECT user_name, min(order_month) AS cohort_month,
        count(*) OVER (PARTITION BY min(order_month)) AS cohort_size
    FROM dated_orders
    WHERE user_name <> ''
    GROUP BY user_name
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
    count(DISTINCT user_name) AS active_buyers, cohort_size,
    active_buyers / cohort_size AS retention
FROM dated_orders JOIN cohorts USING (user_name)
GROUP BY 1, 2, cohort_size
