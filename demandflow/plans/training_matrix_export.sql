-- Standardised six-feature product matrix with the unscaled units target.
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
SELECT product_id, location_id, date,
       [CASE WHEN stddev_pop(inventory_level) OVER () = 0 THEN 0.0e0
                 ELSE (inventory_level - avg(inventory_level) OVER ()) / stddev_pop(inventory_level) OVER () END,
            CASE WHEN stddev_pop(day_of_week) OVER () = 0 THEN 0.0e0
                 ELSE (day_of_week - avg(day_of_week) OVER ()) / stddev_pop(day_of_week) OVER () END,
            CASE WHEN stddev_pop(month) OVER () = 0 THEN 0.0e0
                 ELSE (month - avg(month) OVER ()) / stddev_pop(month) OVER () END,
            CASE WHEN stddev_pop(prev_units_sold) OVER () = 0 THEN 0.0e0
                 ELSE (prev_units_sold - avg(prev_units_sold) OVER ()) / stddev_pop(prev_units_sold) OVER () END,
            CASE WHEN stddev_pop(prev_inventory_level) OVER () = 0 THEN 0.0e0
                 ELSE (prev_inventory_level - avg(prev_inventory_level) OVER ()) / stddev_pop(prev_inventory_level) OVER () END,
            CASE WHEN stddev_pop(rolling_avg_sales) OVER () = 0 THEN 0.0e0
                 ELSE (rolling_avg_sales - avg(rolling_avg_sales) OVER ()) / stddev_pop(rolling_avg_sales) OVER () END] AS features,
       units_sold AS target
FROM train
