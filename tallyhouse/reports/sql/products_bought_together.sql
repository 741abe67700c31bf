WITH sold AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM baskets
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_orders,
    a.n AS orders_a, b.n AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n * b.n) AS lift
FROM sold AS a JOIN sold AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
HAVING count(*) >= 2
