SELECT (delivered_at::DATE - promised_at::DATE)::INT AS days_late, count(*) AS forms,
    avg(feedback_score) AS mean_score, avg((feedback_score <= 2)::INT) AS low_share
FROM answered_forms JOIN dated_orders USING (order_id)
WHERE feedback_score BETWEEN 1 AND 5
GROUP BY 1
