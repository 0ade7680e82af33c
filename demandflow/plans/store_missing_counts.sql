-- NULLs per column of the raw store export.
SELECT 'Store' AS column_name, count(*) - count(Store) AS missing FROM store_days
UNION ALL SELECT 'DayOfWeek', count(*) - count(DayOfWeek) FROM store_days
UNION ALL SELECT 'Date', count(*) - count(Date) FROM store_days
UNION ALL SELECT 'Sales', count(*) - count(Sales) FROM store_days
UNION ALL SELECT 'Customers', count(*) - count(Customers) FROM store_days
UNION ALL SELECT 'Open', count(*) - count(Open) FROM store_days
UNION ALL SELECT 'Promo', count(*) - count(Promo) FROM store_days
UNION ALL SELECT 'StateHoliday', count(*) - count(StateHoliday) FROM store_days
UNION ALL SELECT 'SchoolHoliday', count(*) - count(SchoolHoliday) FROM store_days
