-- Trading days labelled by the 2015-06-01 cutoff.
WITH parsed AS (
    SELECT Store, DayOfWeek,
           CASE WHEN regexp_full_match(Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(Date, '%m/%d/%Y')::DATE END AS Date,
           Sales, Customers, Open, Promo, StateHoliday, SchoolHoliday
    FROM store_days
),
versions AS (SELECT DISTINCT * FROM parsed WHERE Date IS NOT NULL),
clean AS (SELECT * FROM versions QUALIFY count(*) OVER (PARTITION BY Store, Date) = 1)
SELECT Store, Date, Sales,
       CASE WHEN Date < DATE '2015-06-01' THEN 'train' ELSE 'holdout' END AS split
FROM clean WHERE Open = 1 AND Sales > 0
