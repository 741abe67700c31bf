SELECT user_name AS UserID, upper(customer_city) AS UserCity, upper(customer_state) AS UserState,
    customer_zip_code AS UserZIPCode
FROM stage_users
