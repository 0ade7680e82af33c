-- Holdout accuracy of the previous-day and three-day-mean forecasts.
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
    SELECT c.Store, c.Date, c.Sales, c.Promo, c.SchoolHoliday, c.StateHoliday, m.StoreType,
           m.Assortment, coalesce(m.PromoInterval, 'None') AS PromoInterval,
           coalesce(m.CompetitionDistance, 0.0e0) AS CompetitionDistance, m.Promo2,
           coalesce(m.CompetitionOpenSinceMonth, 0) AS csm, coalesce(m.CompetitionOpenSinceYear, 0) AS csy,
           coalesce(m.Promo2SinceWeek, 0) AS psw, coalesce(m.Promo2SinceYear, 0) AS psy
    FROM clean c LEFT JOIN store_master m ON c.Store = m.Store
    WHERE c.Open = 1 AND c.Sales > 0
),
feats AS (
    SELECT Store, Date, Sales, Promo, SchoolHoliday, StateHoliday, StoreType, Assortment, PromoInterval,
           CompetitionDistance, Promo2,
           CAST(year(Date) AS INTEGER) AS year, CAST(month(Date) AS INTEGER) AS month,
           CAST(day(Date) AS INTEGER) AS day, CAST(dayofweek(Date) + 1 AS INTEGER) AS dayOfWeek,
           coalesce(CAST(lag(Sales) OVER (PARTITION BY Store ORDER BY Date) AS DOUBLE), 0.0e0) AS lag_1,
           coalesce(avg(Sales) OVER (PARTITION BY Store ORDER BY Date
                                     ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0.0e0) AS rolling_mean_3,
           CAST(greatest(12 * (year(Date) - csy) + (month(Date) - csm), 0) AS INTEGER) AS CompetitionOpenSince,
           greatest(CAST(12 * (year(Date) - psy) AS DOUBLE)
                    + CAST(weekofyear(Date) - psw AS DOUBLE) / 4.0e0, 0.0e0) AS Promo2OpenSince,
           ln(1.0e0 + Sales) AS LogSales
    FROM joined
),
holdout AS (SELECT * FROM feats WHERE Date >= DATE '2015-06-01' AND Sales > 0),
pairs AS (
    SELECT Store, Sales, 'previous_day' AS baseline, lag_1 AS f FROM holdout
    UNION ALL SELECT Store, Sales, 'rolling_mean_3', rolling_mean_3 FROM holdout
)
SELECT baseline, count(*) AS rows, sqrt(avg((Sales - f) * (Sales - f))) AS rmse,
       avg(abs(Sales - f)) AS mae, 100.0e0 * avg(abs((Sales - f) / Sales)) AS mape,
       sum(-0.5e0 * ((Sales - f) / 1000.0e0) * ((Sales - f) / 1000.0e0)) AS log_likelihood
FROM pairs GROUP BY baseline
