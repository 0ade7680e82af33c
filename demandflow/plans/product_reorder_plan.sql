-- Orders per product and location for two days of demand and a tenth more, less stock.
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
)
SELECT * FROM plan
