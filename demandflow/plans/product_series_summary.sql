-- Length, span, gaps, units and low-stock days per product-location series.
WITH versions AS (SELECT DISTINCT * FROM product_days),
clean AS (
    SELECT date, product_id, location_id, units_sold, inventory_level FROM versions
    QUALIFY count(*) OVER (PARTITION BY product_id, location_id, date) = 1
)
SELECT product_id, location_id, count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
       CAST((max(date) - min(date) + 1) - count(*) AS INTEGER) AS missing_days,
       CAST(sum(units_sold) AS BIGINT) AS units_total,
       count(*) FILTER (WHERE inventory_level < 50) AS low_stock_days
FROM clean GROUP BY product_id, location_id
