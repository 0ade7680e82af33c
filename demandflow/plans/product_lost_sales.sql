-- Runs of days without stock, and the sales missed by the demand of the two stocked days before.
WITH clean AS (
    SELECT * FROM (SELECT DISTINCT * FROM product_days)
    QUALIFY count(*) OVER (PARTITION BY product_id, location_id, date) = 1
),
marked AS (
    SELECT *, count(*) FILTER (WHERE inventory_level > 0 OR inventory_level IS NULL)
                  OVER (PARTITION BY product_id, location_id ORDER BY date) AS run
    FROM clean
),
runs AS (
    SELECT product_id, location_id, run, min(date) AS start_date, max(date) AS end_date, count(*) AS days
    FROM marked WHERE inventory_level <= 0 GROUP BY product_id, location_id, run
),
before AS (
    SELECT r.product_id, r.location_id, r.run, c.units_sold
    FROM runs r JOIN clean c ON c.product_id = r.product_id AND c.location_id = r.location_id
         AND c.date < r.start_date AND c.inventory_level > 0
    QUALIFY row_number() OVER (PARTITION BY r.product_id, r.location_id, r.run ORDER BY c.date DESC) <= 2
),
demand AS (
    SELECT product_id, location_id, run, avg(units_sold) AS daily_demand
    FROM before GROUP BY product_id, location_id, run
)
SELECT r.product_id, r.location_id, r.start_date, r.end_date, r.days, any_value(d.daily_demand) AS daily_demand,
       sum(CASE WHEN d.daily_demand IS NOT NULL
                THEN coalesce(greatest(0.0, CAST(d.daily_demand - m.units_sold AS DOUBLE)), 0.0) END) AS lost_units
FROM runs r
LEFT JOIN demand d ON d.product_id = r.product_id AND d.location_id = r.location_id AND d.run = r.run
JOIN marked m ON m.product_id = r.product_id AND m.location_id = r.location_id AND m.run = r.run AND m.inventory_level <= 0
GROUP BY r.product_id, r.location_id, r.run, r.start_date, r.end_date, r.days
