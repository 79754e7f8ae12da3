"""gridlake: a Spark-native lakehouse for hourly electricity readings.

Readings arrive per hour, area (``country_code``) and generation source
(``production_type``). The library ingests them into a date-partitioned raw
layer, cleanses them into silver, publishes three gold tables (daily
production, energy mix, forecast accuracy), checks every layer with quality
gates, and answers operational and analytical questions over all of it.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's built-in expressions, so Catalyst prunes, pushes down and
partially aggregates on its own. Writing is kept apart from computing, in
:mod:`gridlake.plans.store`.

Package layout:

* :mod:`gridlake.functions` -- column expressions (UTC calendar parts,
  timestamp parsing, stable rounding, calendars).
* :mod:`gridlake.sources` -- table readers with declared schemas, the
  landing-feed parser and the synthetic reading generator.
* :mod:`gridlake.operators` -- cleansing, gold tables, quality gates,
  audits, analytics and sketches.
* :mod:`gridlake.plans` -- multi-step jobs that write tables: storage,
  the gated daily run, backfills, restarts, merges and SQL serving.
* :mod:`gridlake.streaming` -- Structured Streaming versions of ingest,
  cleansing and aggregation.
* :mod:`gridlake.jobs` -- one entry point per job, taking a session and the
  folder that holds the input tables.
"""

__version__ = "0.1.0"
