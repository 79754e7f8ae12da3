"""Table schemas and the fixed vocabulary of the pipeline."""

from __future__ import annotations

from pyspark.sql import types as T

# Natural key of an hourly reading.
NATURAL_KEY = ("datetime", "country_code", "production_type")

# The seven generation sources, spelled as the pipeline writes them.
SOURCES = ("Solar", "Wind", "Hydro", "Nuclear", "Gas", "Coal", "Oil")

# Renewable sources, the default set for renewable shares.
RENEWABLE_SOURCES = ("Solar", "Wind", "Hydro")

# The ten scheduler tasks of one run date, in dependency order.
TASKS = (
    "raw_write", "raw_check", "silver_write", "silver_check",
    "production_write", "production_check",
    "mix_write", "mix_check",
    "accuracy_write", "accuracy_check",
)

# Direct upstream task of each task; raw_write has none.
TASK_PARENT = {
    "raw_write": None,
    "raw_check": "raw_write",
    "silver_write": "raw_check",
    "silver_check": "silver_write",
    "production_write": "silver_check",
    "production_check": "production_write",
    "mix_write": "silver_check",
    "mix_check": "mix_write",
    "accuracy_write": "silver_check",
    "accuracy_check": "accuracy_write",
}


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


D, S, TS, DT, L, I, B = (T.DoubleType(), T.StringType(), T.TimestampType(),
                         T.DateType(), T.LongType(), T.IntegerType(), T.BooleanType())

# Raw layer as stored: one row per appended reading.
READINGS = _struct(
    ("reading_id", L), ("load_id", L), ("actual_load_mw", D), ("country_code", S),
    ("datetime", TS), ("forecast_load_mw", D), ("production_type", S), ("date", DT),
    ("ingested_at", TS),
)

# Landing feed before raw ingest.
READING_FEED = _struct(
    ("record_id", L), ("batch_id", L), ("datetime", S), ("country_code", S),
    ("production_type", S), ("actual_load_mw", D), ("forecast_load_mw", D),
    ("received_at", TS),
)

AREAS = _struct(
    ("country_code", S), ("area_name", S), ("time_zone", S),
    ("production_types", T.ArrayType(S, True)), ("active_from", DT),
)

INSTALLED_CAPACITY = _struct(
    ("capacity_id", L), ("country_code", S), ("production_type", S), ("capacity_mw", D),
    ("valid_from", DT),
)

TASK_RUNS = _struct(
    ("run_id", L), ("logical_date", DT), ("task_name", S), ("try_number", I),
    ("state", S), ("start_ts", TS), ("end_ts", TS),
)

# Raw rows produced by ingesting the feed; record_id is the tie-breaker id.
RAW_INGESTED = _struct(
    ("record_id", L), ("actual_load_mw", D), ("country_code", S), ("datetime", TS),
    ("forecast_load_mw", D), ("production_type", S), ("date", DT),
)

# Silver layer: one row per natural key.
SILVER = _struct(
    ("actual_load_mw", D), ("country_code", S), ("datetime", TS),
    ("forecast_load_mw", D), ("production_type", S), ("date", DT),
)

PRODUCTION_DAILY = _struct(
    ("date", DT), ("country_code", S), ("total_actual_mw", D),
    ("max_actual_mw", D), ("min_actual_mw", D),
)

MIX_DAILY = _struct(
    ("date", DT), ("country_code", S), ("production_type", S),
    ("country_total_mw", D), ("total_per_type_mw", D), ("pct_of_total", D),
)

ACCURACY_DAILY = _struct(
    ("date", DT), ("country_code", S), ("total_actual_load_mw", D),
    ("total_forecast_load_mw", D), ("mae", D), ("mape", D), ("bias", D),
)

QUARANTINE = _struct(
    ("reading_id", L), ("load_id", L), ("datetime", TS), ("country_code", S),
    ("production_type", S), ("actual_load_mw", D), ("forecast_load_mw", D),
    ("date", DT), ("reason", S),
)

GATE_REPORT = _struct(
    ("date", DT), ("table_name", S), ("check_name", S), ("observed", L), ("passed", B),
)

RUN_REPORT = _struct(
    ("date", DT), ("table_name", S), ("rows", L), ("passed", B), ("blocked", B),
)

# How many raw rows a date had when its silver and gold were last built.
BUILT_DAYS = _struct(("date", DT), ("raw_rows", L))

# What identifies the readings that a date was last built from.
DAY_INPUTS = _struct(("date", DT), ("mark", S))

# Compacted days: a hash of the file names they were left with, or the folder that a running compaction fills them from.
COMPACTION = _struct(("date", DT), ("names", S), ("folder", S))

# Register of raw loads: one row per load with its row count as text.
LOAD_REGISTRY = _struct(("id", L), ("data", S))

# Input tables by file name.
INPUT_TABLES = {
    "readings": READINGS,
    "reading_feed": READING_FEED,
    "areas": AREAS,
    "installed_capacity": INSTALLED_CAPACITY,
    "task_runs": TASK_RUNS,
    "production_daily": PRODUCTION_DAILY,
    "mix_daily": MIX_DAILY,
    "accuracy_daily": ACCURACY_DAILY,
}
