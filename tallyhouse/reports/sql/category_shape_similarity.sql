WITH grid AS (
    SELECT category, unnest(range(1, 13)) AS m FROM (SELECT DISTINCT category FROM category_lines)
), shapes AS (
    SELECT grid.category, m, count(order_id) AS own,
        sum(count(order_id)) OVER (PARTITION BY m) - count(order_id) AS rest
    FROM grid LEFT JOIN category_lines AS l ON grid.category = l.category AND m = month(ordered_at)
    GROUP BY 1, 2
)
SELECT category, sum(own)::BIGINT AS line_count, first(m ORDER BY own DESC, m)::INT AS peak_month,
    max(own) / avg(own) AS peak_ratio,
    if(min(own) < max(own) AND min(rest) < max(rest), corr(own, rest), NULL) AS similarity
FROM shapes
GROUP BY category
