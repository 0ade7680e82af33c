-- Raw store days whose Date is an exact M/d/yyyy day, other columns as stored.
SELECT Store, DayOfWeek,
       try_strptime(Date, '%m/%d/%Y')::DATE AS Date,
       Sales, Customers, Open, Promo, StateHoliday, SchoolHoliday
FROM store_days
WHERE regexp_full_match(Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
  AND try_strptime(Date, '%m/%d/%Y') IS NOT NULL
