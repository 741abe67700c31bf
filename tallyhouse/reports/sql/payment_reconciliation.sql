WITH bills AS (
    SELECT order_id, count(*) AS n, coalesce(sum(price), 0) + coalesce(sum(shipping_cost), 0) AS due
    FROM stage_order_items
    GROUP BY order_id
), receipts AS (
    SELECT order_id, count(*) AS n, sum(payment_value) AS received
    FROM stage_payments
    GROUP BY order_id
), balances AS (
    SELECT order_id, coalesce(bills.n, 0) AS line_count, coalesce(receipts.n, 0) AS payment_count,
        coalesce(due, 0)::BIGINT AS billed, coalesce(received, 0)::BIGINT AS paid,
        paid - billed AS difference
    FROM bills FULL JOIN receipts USING (order_id)
)
SELECT order_id,
    CASE
        WHEN line_count = 0 THEN 'no_items'
        WHEN payment_count = 0 THEN 'no_payment'
        WHEN abs(difference) > 2 * line_count + payment_count
        THEN if(difference > 0, 'overpaid', 'underpaid')
    END AS problem,
    line_count, payment_count, billed, paid, difference
FROM balances
WHERE problem IS NOT NULL
