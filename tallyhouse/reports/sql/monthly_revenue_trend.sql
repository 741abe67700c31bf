WITH months AS (
    SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE
        AS order_month
    FROM sales_lines
), totals AS (
    SELECT order_month, count(DISTINCT order_id) AS order_count,
        coalesce(sum(price), 0)::BIGINT AS revenue
    FROM months LEFT JOIN sales_lines USING (order_month)
    GROUP BY order_month
)
SELECT *,
    (sum(revenue) OVER (PARTITION BY year(order_month) ORDER BY order_month))::BIGINT
        AS revenue_ytd,
    revenue / nullif(lag(revenue, 1) OVER (ORDER BY order_month), 0) - 1 AS month_growth,
    revenue / nullif(lag(revenue, 12) OVER (ORDER BY order_month), 0) - 1 AS year_growth
FROM totals
