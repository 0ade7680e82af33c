-- Row and column counts and missing values of the raw product sales.
SELECT count(*) AS row_count, 5 AS column_count,
       count(*) - count(date) AS missing_date, count(*) - count(product_id) AS missing_product_id,
       count(*) - count(location_id) AS missing_location_id,
       count(*) - count(units_sold) AS missing_units_sold,
       count(*) - count(inventory_level) AS missing_inventory_level
FROM product_days
