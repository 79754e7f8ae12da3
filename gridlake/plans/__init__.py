"""Jobs that write the lakehouse: storage, gated runs, backfills, merges, serving."""
