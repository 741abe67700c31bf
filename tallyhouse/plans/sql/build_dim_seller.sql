SELECT seller_id AS SellerID, upper(seller_city) AS SellerCity, upper(seller_state) AS SellerState,
    seller_zip_code AS SellerZIPCode
FROM stage_sellers
