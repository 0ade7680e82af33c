-- Twenty-bin equal-width histograms of five product features.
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
long AS (
    SELECT 'units_sold' AS column_name, CAST(units_sold AS DOUBLE) AS v FROM train
    UNION ALL SELECT 'inventory_level', CAST(inventory_level AS DOUBLE) FROM train
    UNION ALL SELECT 'prev_units_sold', CAST(prev_units_sold AS DOUBLE) FROM train
    UNION ALL SELECT 'prev_inventory_level', CAST(prev_inventory_level AS DOUBLE) FROM train
    UNION ALL SELECT 'rolling_avg_sales', rolling_avg_sales FROM train
),
ranges AS (
    SELECT column_name,
           CASE WHEN min(v) = max(v) THEN min(v) - 0.5e0 ELSE min(v) END AS lo,
           CASE WHEN min(v) = max(v) THEN max(v) + 0.5e0 ELSE max(v) END AS hi
    FROM long GROUP BY column_name
),
binned AS (
    SELECT l.column_name,
           CAST(least(floor((l.v - r.lo) / ((r.hi - r.lo) / 20.0e0)), 19) AS INTEGER) AS bin
    FROM long l JOIN ranges r USING (column_name)
),
counts AS (SELECT column_name, bin, count(*) AS n FROM binned GROUP BY column_name, bin),
grid AS (
    SELECT r.column_name, CAST(b.range AS INTEGER) AS bin,
           r.lo + b.range * ((r.hi - r.lo) / 20.0e0) AS lower,
           r.lo + (b.range + 1) * ((r.hi - r.lo) / 20.0e0) AS upper
    FROM ranges r, range(20) b
)
SELECT g.column_name, g.bin, g.lower, g.upper, coalesce(c.n, 0) AS count
FROM grid g LEFT JOIN counts c ON g.column_name = c.column_name AND g.bin = c.bin
