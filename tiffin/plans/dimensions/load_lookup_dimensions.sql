SELECT 'regions' AS source, region_id AS code_id, region_name AS code_name, city_id AS parent_id,
    delivery_base_fee AS decimal_value, NULL::BOOLEAN AS priority_support, batch_date AS inserted_on
FROM first_regions
UNION ALL
SELECT 'reasons', reason_id, reason_name, reason_category_id, typical_refund_pct, NULL, batch_date FROM first_reasons
UNION ALL
SELECT list_name, code_id, code_name, NULL,
    if(list_name = 'segments', discount_pct, NULL),
    if(list_name = 'segments', lower(priority_support) IN ('true', '1', 'yes'), NULL),
    batch_date
FROM first_codes
