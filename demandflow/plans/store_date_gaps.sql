-- Runs of missing calendar days between each store's present days.
WITH present AS (
    SELECT DISTINCT Store, try_strptime(Date, '%m/%d/%Y')::DATE AS Date
    FROM store_days
    WHERE regexp_full_match(Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
      AND try_strptime(Date, '%m/%d/%Y') IS NOT NULL
),
runs AS (
    SELECT Store, Date, lead(Date) OVER (PARTITION BY Store ORDER BY Date) AS next_date FROM present
)
SELECT Store, Date + 1 AS gap_start, next_date - 1 AS gap_end,
       CAST(next_date - Date - 1 AS INTEGER) AS missing_days
FROM runs WHERE next_date - Date > 1
