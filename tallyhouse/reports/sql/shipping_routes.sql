SELECT upper(seller_state) AS seller_state, user_state, count(*) AS line_count,
    count(DISTINCT order_id) AS order_count, coalesce(sum(shipping_cost), 0)::BIGINT AS shipping,
    coalesce(sum(product_weight_g), 0)::BIGINT AS weight_g,
    count(*) / sum(count(*)) OVER () AS line_share
FROM sales_lines
LEFT JOIN stage_sellers USING (seller_id)
LEFT JOIN stage_products USING (product_id)
LEFT JOIN user_states USING (user_name)
GROUP BY 1, 2
