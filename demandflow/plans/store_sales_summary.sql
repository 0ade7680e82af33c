-- Summary statistics of Sales and Customers on trading days.
WITH parsed AS (
    SELECT Store, DayOfWeek,
           CASE WHEN regexp_full_match(Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(Date, '%m/%d/%Y')::DATE END AS Date,
           Sales, Customers, Open, Promo, StateHoliday, SchoolHoliday
    FROM store_days
),
versions AS (SELECT DISTINCT * FROM parsed WHERE Date IS NOT NULL),
clean AS (SELECT * FROM versions QUALIFY count(*) OVER (PARTITION BY Store, Date) = 1),
trading AS (SELECT * FROM clean WHERE Open = 1 AND Sales > 0)
SELECT 'Sales' AS column_name, count(Sales) AS count, avg(Sales) AS mean, stddev_samp(Sales) AS std,
       CAST(min(Sales) AS DOUBLE) AS min, quantile_cont(Sales, 0.25) AS q25,
       quantile_cont(Sales, 0.5) AS q50, quantile_cont(Sales, 0.75) AS q75,
       CAST(max(Sales) AS DOUBLE) AS max
FROM trading
UNION ALL
SELECT 'Customers', count(Customers), avg(Customers), stddev_samp(Customers),
       CAST(min(Customers) AS DOUBLE), quantile_cont(Customers, 0.25),
       quantile_cont(Customers, 0.5), quantile_cont(Customers, 0.75), CAST(max(Customers) AS DOUBLE)
FROM trading
