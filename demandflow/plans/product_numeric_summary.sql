-- Summary statistics of the numeric columns of the product training export.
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
SELECT 'units_sold' AS column_name, count(units_sold) AS count, avg(units_sold) AS mean, stddev_samp(units_sold) AS std,
       CAST(min(units_sold) AS DOUBLE) AS min, quantile_cont(units_sold, 0.25) AS q25, quantile_cont(units_sold, 0.5) AS q50,
       quantile_cont(units_sold, 0.75) AS q75, CAST(max(units_sold) AS DOUBLE) AS max
FROM train
UNION ALL
SELECT 'inventory_level' AS column_name, count(inventory_level) AS count, avg(inventory_level) AS mean, stddev_samp(inventory_level) AS std,
       CAST(min(inventory_level) AS DOUBLE) AS min, quantile_cont(inventory_level, 0.25) AS q25, quantile_cont(inventory_level, 0.5) AS q50,
       quantile_cont(inventory_level, 0.75) AS q75, CAST(max(inventory_level) AS DOUBLE) AS max
FROM train
UNION ALL
SELECT 'day_of_week' AS column_name, count(day_of_week) AS count, avg(day_of_week) AS mean, stddev_samp(day_of_week) AS std,
       CAST(min(day_of_week) AS DOUBLE) AS min, quantile_cont(day_of_week, 0.25) AS q25, quantile_cont(day_of_week, 0.5) AS q50,
       quantile_cont(day_of_week, 0.75) AS q75, CAST(max(day_of_week) AS DOUBLE) AS max
FROM train
UNION ALL
SELECT 'month' AS column_name, count(month) AS count, avg(month) AS mean, stddev_samp(month) AS std,
       CAST(min(month) AS DOUBLE) AS min, quantile_cont(month, 0.25) AS q25, quantile_cont(month, 0.5) AS q50,
       quantile_cont(month, 0.75) AS q75, CAST(max(month) AS DOUBLE) AS max
FROM train
UNION ALL
SELECT 'prev_units_sold' AS column_name, count(prev_units_sold) AS count, avg(prev_units_sold) AS mean, stddev_samp(prev_units_sold) AS std,
       CAST(min(prev_units_sold) AS DOUBLE) AS min, quantile_cont(prev_units_sold, 0.25) AS q25, quantile_cont(prev_units_sold, 0.5) AS q50,
       quantile_cont(prev_units_sold, 0.75) AS q75, CAST(max(prev_units_sold) AS DOUBLE) AS max
FROM train
UNION ALL
SELECT 'prev_inventory_level' AS column_name, count(prev_inventory_level) AS count, avg(prev_inventory_level) AS mean, stddev_samp(prev_inventory_level) AS std,
       CAST(min(prev_inventory_level) AS DOUBLE) AS min, quantile_cont(prev_inventory_level, 0.25) AS q25, quantile_cont(prev_inventory_level, 0.5) AS q50,
       quantile_cont(prev_inventory_level, 0.75) AS q75, CAST(max(prev_inventory_level) AS DOUBLE) AS max
FROM train
UNION ALL
SELECT 'rolling_avg_sales' AS column_name, count(rolling_avg_sales) AS count, avg(rolling_avg_sales) AS mean, stddev_samp(rolling_avg_sales) AS std,
       CAST(min(rolling_avg_sales) AS DOUBLE) AS min, quantile_cont(rolling_avg_sales, 0.25) AS q25, quantile_cont(rolling_avg_sales, 0.5) AS q50,
       quantile_cont(rolling_avg_sales, 0.75) AS q75, CAST(max(rolling_avg_sales) AS DOUBLE) AS max
FROM train
UNION ALL
SELECT 'low_inventory_flag' AS column_name, count(low_inventory_flag) AS count, avg(low_inventory_flag) AS mean, stddev_samp(low_inventory_flag) AS std,
       CAST(min(low_inventory_flag) AS DOUBLE) AS min, quantile_cont(low_inventory_flag, 0.25) AS q25, quantile_cont(low_inventory_flag, 0.5) AS q50,
       quantile_cont(low_inventory_flag, 0.75) AS q75, CAST(max(low_inventory_flag) AS DOUBLE) AS max
FROM train
