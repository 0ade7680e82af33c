-- Position, name, type and non-NULL count of each raw product column.
SELECT 1 AS position, 'date' AS column_name, 'date' AS data_type, count(date) AS non_null FROM product_days
UNION ALL SELECT 2, 'product_id', 'string', count(product_id) FROM product_days
UNION ALL SELECT 3, 'location_id', 'string', count(location_id) FROM product_days
UNION ALL SELECT 4, 'units_sold', 'int', count(units_sold) FROM product_days
UNION ALL SELECT 5, 'inventory_level', 'int', count(inventory_level) FROM product_days
