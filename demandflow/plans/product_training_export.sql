-- Complete product feature rows.
WITH versions AS (SELECT DISTINCT * FROM product_days),
clean AS (
    SELECT date, product_id, location_id, units_sold, inventory_level FROM versions
    QUALIFY count(*) OVER (PARTITION BY product_id, location_id, date) = 1
),
feats AS (
    SELECT date, product_id, location_id, units_sold, inventory_level,
           CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, CAST(month(date) AS INTEGER) AS month,
           lag(units_sold) OVER (PARTITION BY product_id, location_id ORDER BY date) AS prev_units_sold,
           lag(inventory_level) OVER (PARTITION BY product_id, location_id ORDER BY date)
               AS prev_inventory_level,
           avg(units_sold) OVER (PARTITION BY product_id, location_id ORDER BY date
                                 ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS rolling_avg_sales,
           CASE WHEN inventory_level < 50 THEN 1 ELSE 0 END AS low_inventory_flag
    FROM clean
),
train AS (
    SELECT * FROM feats
    WHERE units_sold IS NOT NULL AND inventory_level IS NOT NULL AND prev_units_sold IS NOT NULL
      AND prev_inventory_level IS NOT NULL AND rolling_avg_sales IS NOT NULL
)
SELECT * FROM train
