-- One clean row per product, location and day.
WITH versions AS (SELECT DISTINCT * FROM product_days),
clean AS (
    SELECT date, product_id, location_id, units_sold, inventory_level FROM versions
    QUALIFY count(*) OVER (PARTITION BY product_id, location_id, date) = 1
)
SELECT * FROM clean
