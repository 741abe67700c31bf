WITH totals AS (
    SELECT replace(payment_type, '_', ' ') AS label, payment_installments AS installments,
        count(*) AS payment_count, sum(payment_value)::BIGINT AS total_value,
        avg(payment_value) AS mean_value, median(payment_value::DOUBLE) AS median_value
    FROM stage_payments
    GROUP BY 1, 2
)
SELECT label AS payment_type, installments, payment_count,
    payment_count / sum(payment_count) OVER (PARTITION BY label) AS type_share,
    total_value, mean_value, median_value
FROM totals
