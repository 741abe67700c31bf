WITH totals AS (
    SELECT user_state, category,
        coalesce(sum(price) FILTER (season = 'Fall'), 0)::BIGINT AS fall_revenue,
        coalesce(sum(price) FILTER (season <> 'Fall'), 0)::BIGINT AS other_revenue,
        (other_revenue - 3 * fall_revenue) / 3 AS shortfall
    FROM category_lines LEFT JOIN user_states USING (user_name)
    GROUP BY 1, 2
)
SELECT user_state,
    (row_number() OVER (PARTITION BY user_state ORDER BY shortfall DESC, category))::INT AS place,
    category, fall_revenue, other_revenue, shortfall
FROM totals
WHERE shortfall > 0
QUALIFY place <= 3
