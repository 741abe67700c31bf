SELECT PaymentType, NumberOfPayments, PercentageOfTotal FROM payment_types
