-- Pearson correlations of five product features and the low-stock flag.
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
),
numbered AS (SELECT row_number() OVER () AS rid, * FROM train),
long AS (
    SELECT rid, 'units_sold' AS name, CAST(units_sold AS DOUBLE) AS v FROM numbered
    UNION ALL SELECT rid, 'inventory_level', CAST(inventory_level AS DOUBLE) FROM numbered
    UNION ALL SELECT rid, 'prev_units_sold', CAST(prev_units_sold AS DOUBLE) FROM numbered
    UNION ALL SELECT rid, 'prev_inventory_level', CAST(prev_inventory_level AS DOUBLE) FROM numbered
    UNION ALL SELECT rid, 'rolling_avg_sales', rolling_avg_sales FROM numbered
    UNION ALL SELECT rid, 'low_inventory_flag', CAST(low_inventory_flag AS DOUBLE) FROM numbered
)
SELECT a.name AS column_a, b.name AS column_b,
       CASE WHEN stddev_samp(a.v) > 0 AND stddev_samp(b.v) > 0 THEN
            CASE WHEN a.name = b.name THEN 1.0e0
                 ELSE covar_samp(a.v, b.v) / (stddev_samp(a.v) * stddev_samp(b.v)) END
       END AS correlation
FROM long a JOIN long b ON a.rid = b.rid
GROUP BY a.name, b.name
