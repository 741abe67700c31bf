SELECT order_id AS OrderID, user_name AS UserID, order_status AS OrderStatus,
    ordered_at AS OrderDate, approved_at AS OrderApprovedDate, picked_up_at AS PickupDate,
    delivered_at AS DeliveredDate, promised_at AS EstimatedTimeDelivery
FROM dated_orders
