WITH totals AS (
    SELECT product_id, category, coalesce(sum(price), 0)::BIGINT AS revenue
    FROM category_lines
    WHERE product_id <> ''
    GROUP BY 1, 2
)
SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id) AS overall_place,
    row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS category_place,
    sum(revenue) OVER (ORDER BY revenue DESC, product_id) / nullif(sum(revenue) OVER (), 0)
        AS cumulative_share
FROM totals
