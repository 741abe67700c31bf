SELECT * FROM payment_types
