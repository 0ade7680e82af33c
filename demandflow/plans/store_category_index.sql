-- Category-to-index table of the four store categories over clean days with attributes.
WITH parsed AS (
    SELECT Store, DayOfWeek,
           CASE WHEN regexp_full_match(Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(Date, '%m/%d/%Y')::DATE END AS Date,
           Sales, Customers, Open, Promo, StateHoliday, SchoolHoliday
    FROM store_days
),
versions AS (SELECT DISTINCT * FROM parsed WHERE Date IS NOT NULL),
clean AS (SELECT * FROM versions QUALIFY count(*) OVER (PARTITION BY Store, Date) = 1),
joined AS (
    SELECT m.StoreType, m.Assortment, c.StateHoliday,
           CASE WHEN m.Store IS NULL OR m.PromoInterval IS NULL THEN 'None' ELSE m.PromoInterval END
               AS PromoInterval
    FROM clean c LEFT JOIN store_master m ON c.Store = m.Store
),
pairs AS (
    SELECT 'StoreType' AS column_name, StoreType AS value FROM joined
    UNION ALL SELECT 'Assortment', Assortment FROM joined
    UNION ALL SELECT 'StateHoliday', StateHoliday FROM joined
    UNION ALL SELECT 'PromoInterval', PromoInterval FROM joined
),
counts AS (SELECT column_name, value, count(*) AS rows FROM pairs GROUP BY column_name, value),
known AS (
    SELECT column_name,
           CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value ASC) - 1 AS INTEGER)
               AS index,
           value, rows
    FROM counts WHERE value IS NOT NULL
),
names AS (SELECT * FROM (VALUES ('StoreType'), ('Assortment'), ('StateHoliday'), ('PromoInterval')) t(column_name))
SELECT column_name, index, value, rows FROM known
UNION ALL
SELECT n.column_name,
       CAST((SELECT count(*) FROM known k WHERE k.column_name = n.column_name) AS INTEGER),
       NULL,
       coalesce((SELECT rows FROM counts c WHERE c.column_name = n.column_name AND c.value IS NULL), 0)
FROM names n
