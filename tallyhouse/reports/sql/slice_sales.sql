SELECT grouping(season, category, user_state)::INT AS rolled_up, season, category, user_state,
    count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    coalesce(sum(price), 0)::BIGINT AS revenue, coalesce(sum(shipping_cost), 0)::BIGINT AS shipping
FROM category_lines LEFT JOIN user_states USING (user_name)
WHERE order_id IN (
    SELECT order_id FROM stage_payments WHERE payment_type IN ('credit card', 'credit_card')
)
GROUP BY CUBE (season, category, user_state)
HAVING count(*) > 0
