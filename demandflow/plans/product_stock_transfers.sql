-- Surplus stock moved to the locations that need it: both laid end to end per product, largest first.
WITH clean AS (
    SELECT * FROM (SELECT DISTINCT * FROM product_days)
    QUALIFY count(*) OVER (PARTITION BY product_id, location_id, date) = 1
),
last_rows AS (
    SELECT * FROM clean
    QUALIFY row_number() OVER (PARTITION BY product_id, location_id ORDER BY date DESC) <= 2
),
demand AS (
    SELECT product_id, location_id, max(date) AS as_of,
           CAST((SELECT max(date) FROM clean) - max(date) AS INTEGER) AS days_old,
           arg_max_null(inventory_level, date) AS inventory_level, avg(units_sold) AS daily_demand
    FROM last_rows GROUP BY product_id, location_id
),
plan AS (
    SELECT *, CASE WHEN daily_demand IS NULL OR inventory_level IS NULL THEN NULL
                   WHEN daily_demand = 0 THEN 0.0
                   ELSE greatest(0.0, floor(100 * (daily_demand * 2 + 0.1::DOUBLE * (daily_demand * 2) - inventory_level) + 0.5) / 100)
              END AS reorder_qty
    FROM demand
),
sides AS (
    SELECT product_id, location_id, reorder_qty > 0 AS needs,
           CAST(CASE WHEN reorder_qty > 0 THEN ceil(reorder_qty)
                     ELSE floor(floor(100 * (inventory_level - (daily_demand * 2 + 0.1::DOUBLE * (daily_demand * 2))) + 0.5) / 100)
                END AS BIGINT) AS units
    FROM plan WHERE days_old <= 7 AND reorder_qty IS NOT NULL
),
placed AS (
    SELECT *, sum(units) OVER (PARTITION BY product_id, needs ORDER BY units DESC, location_id
                               ROWS UNBOUNDED PRECEDING) AS stop
    FROM sides WHERE units > 0
)
SELECT g.product_id, g.location_id AS from_location, t.location_id AS to_location,
       CAST(least(g.stop, t.stop) - greatest(g.stop - g.units, t.stop - t.units) AS BIGINT) AS units
FROM placed g JOIN placed t ON g.product_id = t.product_id AND NOT g.needs AND t.needs
     AND g.stop - g.units < t.stop AND t.stop - t.units < g.stop
