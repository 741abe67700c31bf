WITH order_values AS (
    SELECT user_name, ordered_at::DATE AS day,
        (SELECT sum(price) FROM stage_order_items i WHERE i.order_id = o.order_id) AS value
    FROM dated_orders o WHERE user_name <> ''
), measured AS (
    SELECT user_name, ((SELECT max(day) FROM order_values) - max(day))::INT AS recency_days,
        count(*) AS order_count, coalesce(sum(value), 0)::BIGINT AS revenue
    FROM order_values GROUP BY 1
), scored AS (
    SELECT *,
        1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
        1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS frequency_score,
        1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS revenue_score
    FROM measured
)
SELECT *, concat(recency_score, frequency_score, revenue_score) AS segment FROM scored
