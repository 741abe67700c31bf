WITH labels(axis, label, sort_order) AS (
    SELECT 'season', ['Winter', 'Spring', 'Summer', 'Fall'][n], n FROM range(1, 5) AS t(n)
    UNION ALL SELECT 'month', monthname(make_date(2023, n, 1)), n FROM range(1, 13) AS t(n)
    UNION ALL SELECT 'weekday', dayname(make_date(2023, 1, n)), n FROM range(1, 8) AS t(n)
), labelled AS (
    SELECT unnest([season, monthname(ordered_at), dayname(ordered_at)]) AS label, order_id
    FROM dated_orders
)
SELECT axis, label, sort_order::INT AS sort_order, count(order_id) AS order_count
FROM labels LEFT JOIN labelled USING (label)
GROUP BY 1, 2, 3
