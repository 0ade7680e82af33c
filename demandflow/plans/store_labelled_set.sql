-- Eleven calendar and category-index features per clean store day, with Sales as the label.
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
    SELECT c.*, m.StoreType, m.Assortment, coalesce(m.PromoInterval, 'None') AS PromoInterval
    FROM clean c LEFT JOIN store_master m ON c.Store = m.Store
),
pairs AS (
    SELECT 'StoreType' AS column_name, StoreType AS value FROM joined
    UNION ALL SELECT 'Assortment', Assortment FROM joined
    UNION ALL SELECT 'StateHoliday', StateHoliday FROM joined
    UNION ALL SELECT 'PromoInterval', PromoInterval FROM joined
),
counts AS (SELECT column_name, value, count(*) AS n FROM pairs WHERE value IS NOT NULL GROUP BY column_name, value),
ranks AS (
    SELECT column_name, value,
           row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) - 1 AS idx
    FROM counts
),
ks AS (SELECT column_name, count(*) AS k FROM counts GROUP BY column_name),
indexed AS (
    SELECT j.*,
           coalesce(sh.idx, (SELECT k FROM ks WHERE column_name = 'StateHoliday'), 0) AS sh_idx,
           coalesce(st.idx, (SELECT k FROM ks WHERE column_name = 'StoreType'), 0) AS st_idx,
           coalesce(a.idx, (SELECT k FROM ks WHERE column_name = 'Assortment'), 0) AS a_idx,
           coalesce(pi.idx, (SELECT k FROM ks WHERE column_name = 'PromoInterval'), 0) AS pi_idx
    FROM joined j
    LEFT JOIN ranks sh ON sh.column_name = 'StateHoliday' AND sh.value = j.StateHoliday
    LEFT JOIN ranks st ON st.column_name = 'StoreType' AND st.value = j.StoreType
    LEFT JOIN ranks a ON a.column_name = 'Assortment' AND a.value = j.Assortment
    LEFT JOIN ranks pi ON pi.column_name = 'PromoInterval' AND pi.value = j.PromoInterval
)
SELECT [CAST(Store AS DOUBLE), dayofweek(Date) + 1, Promo, SchoolHoliday, year(Date), month(Date),
        day(Date), sh_idx, st_idx, a_idx, pi_idx]::DOUBLE[] AS features,
       Sales AS label
FROM indexed
WHERE Sales IS NOT NULL AND Promo IS NOT NULL AND SchoolHoliday IS NOT NULL AND Store IS NOT NULL
