-- Raw readings of the latest run date.
SELECT * FROM readings WHERE date = (SELECT max(date) FROM readings)
