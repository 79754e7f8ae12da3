-- Year, month and day of each run date as text without leading zeros.
SELECT DISTINCT date, CAST(year(date) AS VARCHAR) AS year, CAST(month(date) AS VARCHAR) AS month,
       CAST(day(date) AS VARCHAR) AS day
FROM readings WHERE date IS NOT NULL
