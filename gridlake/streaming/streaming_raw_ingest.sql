-- The raw table a finished stream leaves: one parsed row per feed record, as the batch ingest.
SELECT * FROM @raw_ingest@ r
