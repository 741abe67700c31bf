SELECT month(ordered_at)::INT AS MonthNumber, rpad(monthname(ordered_at), 9, ' ') AS MonthName,
    count(*) AS TotalOrders
FROM dated_orders
GROUP BY 1, 2
