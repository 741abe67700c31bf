SELECT row_number() OVER (ORDER BY order_id, payment_sequential) AS PaymentID,
    order_id AS OrderID, payment_sequential AS PaymentSequential,
    replace(payment_type, '_', ' ') AS PaymentType, payment_installments AS PaymentInstallments,
    payment_value AS PaymentValue
FROM stage_payments
