WITH labelled AS (
    SELECT upper(revenue) = 'TRUE' AS purchased, product_related,
        unnest(['visit_month', 'visitor_type', 'traffic_type', 'region_code', 'weekend'])
            AS dimension,
        upper(unnest([visit_month, visitor_type, traffic_type::TEXT, region_code::TEXT, weekend]))
            AS label
    FROM stage_sessions
    WHERE upper(revenue) IN ('TRUE', 'FALSE')
)
SELECT dimension, label, count(*) AS sessions, count(*) FILTER (purchased) AS purchases,
    purchases / sessions AS conversion, avg(product_related) AS mean_product_pages
FROM labelled
GROUP BY dimension, label
