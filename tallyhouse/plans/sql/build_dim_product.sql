SELECT product_id AS ProductID, ifnull(product_category, 'N/A') AS ProductCategory,
    product_name_length AS ProductNameLength,
    product_description_length AS ProductDescriptionLength,
    product_photos_qty AS ProductPhotosQty, product_weight_g AS ProductWeight_g,
    product_length_cm AS ProductLength_cm, product_height_cm AS ProductHeight_cm,
    product_width_cm AS ProductWidth_cm
FROM stage_products
