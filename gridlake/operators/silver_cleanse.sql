-- The silver layer over every dated raw reading.
SELECT * FROM @silver@ s
