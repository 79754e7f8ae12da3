-- The silver table a finished stream leaves: the cleanse over rows accepted within the lateness bound.
SELECT * FROM @accepted_silver_rows@ s
