SELECT season AS Season, count(*) AS TotalOrders FROM dated_orders GROUP BY 1
