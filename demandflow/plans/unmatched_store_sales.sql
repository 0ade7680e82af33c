-- Stores with sales rows but no attribute row.
SELECT Store, count(*) AS rows,
       min(CASE WHEN regexp_full_match(Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(Date, '%m/%d/%Y')::DATE END) AS first_date,
       max(CASE WHEN regexp_full_match(Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(Date, '%m/%d/%Y')::DATE END) AS last_date
FROM store_days
WHERE Store NOT IN (SELECT Store FROM store_master WHERE Store IS NOT NULL)
GROUP BY Store
