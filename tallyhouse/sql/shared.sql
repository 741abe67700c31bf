WITH order_times AS (
    SELECT *, list_transform(
        [order_date, order_approved_date, pickup_date, delivered_date, estimated_time_delivery],
        lambda t: CASE
            WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
                AND t NOT LIKE '%/0000 %'
            THEN try_strptime(t, '%m/%d/%Y %H:%M')
        END
    ) AS times
    FROM stage_orders
), dated_orders AS (
    SELECT order_id, user_name, order_status, dv_load_timestamp AS order_stamp,
        times[1] AS ordered_at, times[2] AS approved_at, times[3] AS picked_up_at,
        times[4] AS delivered_at, times[5] AS promised_at,
        date_trunc('month', times[1])::DATE AS order_month,
        CASE
            WHEN month(times[1]) BETWEEN 3 AND 5 THEN 'Spring'
            WHEN month(times[1]) BETWEEN 6 AND 8 THEN 'Summer'
            WHEN month(times[1]) BETWEEN 9 AND 11 THEN 'Fall'
            ELSE 'Winter'
        END AS season
    FROM order_times
    WHERE times[1] IS NOT NULL
), delivered_orders AS (
    SELECT * FROM dated_orders WHERE delivered_at >= ordered_at
), calendar_days AS (
    SELECT DISTINCT seen::DATE AS d
    FROM (SELECT unnest(times[1:4]) AS seen FROM order_times)
    WHERE seen IS NOT NULL
), sales_lines AS (
    SELECT * FROM stage_order_items JOIN dated_orders USING (order_id)
), category_lines AS (
    SELECT sales_lines.*, coalesce(replace(product_category, '_', ' '), 'N/A') AS category
    FROM sales_lines LEFT JOIN stage_products USING (product_id)
), sales_fact AS (
    SELECT order_id AS OrderID, product_id AS ProductID, order_item_id AS LineItemNumber,
        user_name AS UserID, seller_id AS SellerID, strftime(ordered_at, '%Y%m%d')::INT AS TimeKey,
        TRY_CAST(price AS DECIMAL(10, 2)) AS Price,
        TRY_CAST(shipping_cost AS DECIMAL(10, 2)) AS ShippingCost
    FROM sales_lines
), user_states AS (
    SELECT user_name, upper(customer_state) AS user_state FROM stage_users
), form_times AS (
    SELECT *, list_transform(
        [feedback_form_sent_date, feedback_answer_date],
        lambda t: CASE
            WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND t NOT LIKE '0000%'
            THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
        END
    ) AS times
    FROM stage_feedback
), answered_forms AS (
    SELECT feedback_id, order_id, feedback_score, times[1] AS sent_at, times[2] AS answered_at
    FROM form_times
    WHERE times[1] IS NOT NULL AND times[2] IS NOT NULL
), payment_types AS (
    SELECT replace(payment_type, '_', ' ') AS PaymentType, count(*) AS NumberOfPayments,
        coalesce(sum(payment_value), 0)::BIGINT AS TotalValue,
        ((count(*) * 100000 // sum(count(*)) OVER () + 5) // 10 * 0.01)::DECIMAL(5, 2)
            AS PercentageOfTotal
    FROM stage_payments
    GROUP BY 1
), baskets AS (
    SELECT DISTINCT order_id, product_id FROM stage_order_items WHERE product_id <> ''
)
