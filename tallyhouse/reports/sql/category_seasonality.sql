SELECT category, month(ordered_at)::INT AS month_number, season, count(*) AS line_count,
    coalesce(sum(price), 0)::BIGINT AS revenue,
    revenue / nullif(sum(revenue) OVER (PARTITION BY category), 0) AS category_share
FROM category_lines
GROUP BY 1, 2, 3
