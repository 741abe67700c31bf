WITH totals AS (
    SELECT category, count(*) AS line_count, coalesce(sum(price), 0)::BIGINT AS revenue
    FROM category_lines
    GROUP BY category
)
SELECT (row_number() OVER (ORDER BY revenue DESC, category))::INT AS place, *,
    revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share
FROM totals
QUALIFY place <= 3
