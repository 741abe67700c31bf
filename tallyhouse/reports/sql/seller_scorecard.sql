WITH scores AS (
    SELECT seller_id, avg(feedback_score) AS mean_score
    FROM (SELECT DISTINCT seller_id, order_id FROM sales_lines) JOIN answered_forms USING (order_id)
    WHERE feedback_score BETWEEN 1 AND 5
    GROUP BY seller_id
)
SELECT seller_id, count(order_id) AS line_count, count(DISTINCT order_id) AS order_count,
    count(DISTINCT nullif(user_name, '')) AS buyers, coalesce(sum(price), 0)::BIGINT AS revenue,
    count(*) FILTER (
        regexp_full_match(pickup_limit_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND pickup_limit_date NOT LIKE '0000%'
        AND picked_up_at > try_strptime(pickup_limit_date, '%Y-%m-%d %H:%M:%S')
    ) AS late_pickups,
    mean_score
FROM stage_sellers LEFT JOIN sales_lines USING (seller_id) LEFT JOIN scores USING (seller_id)
GROUP BY seller_id, mean_score
