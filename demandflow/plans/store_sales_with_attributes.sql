-- Clean store days left-joined to their store attributes.
WITH parsed AS (
    SELECT Store, DayOfWeek,
           CASE WHEN regexp_full_match(Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(Date, '%m/%d/%Y')::DATE END AS Date,
           Sales, Customers, Open, Promo, StateHoliday, SchoolHoliday
    FROM store_days
),
versions AS (SELECT DISTINCT * FROM parsed WHERE Date IS NOT NULL),
clean AS (SELECT * FROM versions QUALIFY count(*) OVER (PARTITION BY Store, Date) = 1)
SELECT c.Store, c.Date, c.DayOfWeek, c.Sales, c.Customers, c.Open, c.Promo, c.StateHoliday,
       c.SchoolHoliday, m.StoreType, m.Assortment, m.CompetitionDistance,
       m.CompetitionOpenSinceMonth, m.CompetitionOpenSinceYear, m.Promo2, m.Promo2SinceWeek,
       m.Promo2SinceYear, m.PromoInterval
FROM clean c LEFT JOIN store_master m ON c.Store = m.Store
