"""Layered, day-partitioned tables in the session catalog.

A :class:`Lakehouse` owns three namespaces (``raw``, ``silver``, ``gold``,
plus ``ops`` for run logs) under one root folder. Tables are Parquet,
partitioned by ``date``, so a read for some days touches only those
partition folders (``PartitionFilters`` in the plan).

Writes:

* :meth:`Lakehouse.append` adds rows, matching columns by name.
* :meth:`Lakehouse.replace_days` makes a rerun idempotent: it overwrites exactly
  the requested days with the new rows, so a day that now has no rows
  ends up empty and every other day is left exactly as stored.

Rows without a date form a partition of their own; among days it goes by ``None``.

A *standing* lakehouse outlives the session's catalog: its tables are external, so a later
session that opens the same location finds what is stored there.

Plain Parquet has no atomic multi-partition commit, so a single writer per
table is assumed; a failed replace is repaired by running it again.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.functions.calendar import DateLike, as_date, in_date_range

_OVERWRITE = "spark.sql.sources.partitionOverwriteMode"
LAYERS = ("raw", "silver", "gold", "ops")


Day = _dt.date | None


def on_days(days: Iterable[Day], column: str = "date") -> Column:
    """Rows of the given days, as a partition filter; ``None`` stands for rows without a date."""
    days = set(days)
    dated = F.col(column).isin(sorted(days - {None}))
    return F.col(column).isNull() | dated if None in days else dated


def _spec(day: Day) -> str:
    return f"PARTITION (date = {'null' if day is None else f'DATE{day.isoformat()!r}'})"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def dealt(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Rows in as many partitions per day as it shall have files."""
    parts = F.broadcast(files.select(F.col("date").alias("of"), F.col("files").cast("int").alias("parts")))  # a row per day
    return (rows.join(parts, F.col("date").eqNullSafe(F.col("of")), "left")
            .withColumn("part", F.pmod(F.xxhash64(*rows.columns), F.coalesce("parts", F.lit(1))))
            .repartition("date", "part").select(*rows.columns))


class Lakehouse:
    """Raw, silver, gold and ops namespaces rooted at ``location``.

    ``prefix`` keeps several lakehouses apart in one catalog; namespaces are
    named ``<prefix><layer>``.
    """

    def __init__(self, spark: SparkSession, location: str, prefix: str = "", standing: bool = False):
        self.spark = spark
        self.location = location.rstrip("/")
        self.prefix = prefix
        self.standing = standing

    @classmethod
    def fresh(cls, spark: SparkSession, location: str) -> Lakehouse:
        """A lakehouse with a unique namespace prefix, for one-off jobs."""
        return cls(spark, location, prefix=f"gl{uuid.uuid4().hex[:10]}_")

    # names -----------------------------------------------------------------
    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.namespace(layer)}.{table}"

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, table))

    # create ----------------------------------------------------------------
    def ensure(self, layer: str, table: str, schema: T.StructType,
               partition_by: str | None = "date") -> str:
        """Create the layer's namespace and the table if absent."""
        ns = self.namespace(layer)
        # Dropping a namespace removes its folder, so that of a standing lakehouse holds no tables.
        home = f"{self.location}/names/{layer}" if self.standing else f"{self.location}/{layer}"
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns} LOCATION '{home}'")
        name = self.name(layer, table)
        part = f" PARTITIONED BY ({partition_by})" if partition_by else ""
        if not self.standing:
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet{part}")
        elif not self.exists(layer, table):
            folder = f"{self.location}/{layer}/{table}"
            nothing = self.spark.createDataFrame([], schema).write.mode("append")  # leaves a folder to search
            (nothing.partitionBy(partition_by) if partition_by else nothing).parquet(folder)
            self.spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet{part} LOCATION '{folder}'")
            if partition_by:
                self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        return name

    def columns(self, layer: str, table: str) -> list[str]:
        return self.spark.table(self.name(layer, table)).columns

    # read ------------------------------------------------------------------
    def read(self, layer: str, table: str, start: DateLike = None, end: DateLike = None,
             schema: T.StructType | None = None) -> DataFrame:
        """Rows of a table; with bounds, only those partitions are scanned.

        The catalog lists the partition column last; ``schema`` restores the
        declared column order.
        """
        self.spark.catalog.refreshTable(self.name(layer, table))  # another session may have written
        df = self.spark.table(self.name(layer, table))
        if schema is not None:
            df = df.select(*schema.fieldNames())
        if start is not None or end is not None:
            df = df.where(in_date_range("date", start, end))
        return df

    # write -----------------------------------------------------------------
    def append(self, df: DataFrame, layer: str, table: str,
               schema: T.StructType | None = None) -> str:
        """Append rows, matching columns by name; creates the table if needed.

        A ``rebalance`` hint on ``date`` lets adaptive execution size the
        write tasks, so a many-day write neither creates a file per task per
        day nor piles one big day onto one task.
        """
        name = self.ensure(layer, table, schema or df.schema)
        cols = self.columns(layer, table)
        (df.select(*cols).hint("rebalance", "date")
         .write.mode("append").format("parquet").partitionBy("date").saveAsTable(name))
        return name

    def clear_days(self, layer: str, table: str, days: Iterable[Day]) -> None:
        """Remove the partitions of ``days``."""
        days = set(days)
        if self.standing and days:  # dropping an external partition leaves its files, so those that exist are emptied
            days &= set(self.days(layer, table))
            nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})"
                                for f in self.spark.table(self.name(layer, table)).schema if f.name != "date")
            for day in days:
                self.spark.sql(f"INSERT OVERWRITE {self.name(layer, table)} {_spec(day)} SELECT {nothing} WHERE false")
        if days:
            self.spark.sql(f"ALTER TABLE {self.name(layer, table)} DROP IF EXISTS "
                           + ", ".join(map(_spec, sorted(days, key=str))))

    def days(self, layer: str, table: str) -> list[Day]:
        """The days that have a partition."""
        parts = self.spark.sql(f"SHOW PARTITIONS {self.name(layer, table)}").collect()
        names = [r[0].removeprefix("date=") for r in parts]
        return [_dt.date.fromisoformat(n) if n[:1].isdigit() else None for n in names]

    def replace_days(self, df: DataFrame, layer: str, table: str, days: Iterable[Day],
                     schema: T.StructType | None = None, files: DataFrame | None = None) -> str:
        """Replace exactly ``days`` by the rows of those days.

        The new partitions take the place of the old ones once all are written, so a
        failed write leaves the table as it was. Days without rows are cleared last.

        Rows of ``df`` outside ``days`` are ignored; a listed day without rows
        ends up empty; days not listed are never touched. Running it again
        with the same input gives the same table. ``files`` has the columns ``date`` and ``files`` and
        says how many files a day gets; without it adaptive execution decides.
        """
        name = self.ensure(layer, table, schema or df.schema)
        days = {as_date(d) for d in days}
        if not days:
            return name
        written = Observation()
        rows = df.select(*self.columns(layer, table)).where(on_days(days))
        rows = rows.hint("rebalance", "date") if files is None else dealt(rows, files)
        rows = rows.observe(written, F.collect_set("date").alias("days"), F.count_if(F.col("date").isNull()).alias("undated"))
        conf = df.sparkSession.conf
        mode = conf.get(_OVERWRITE)
        conf.set(_OVERWRITE, "dynamic")
        try:
            rows.write.mode("overwrite").insertInto(name)
        finally:
            conf.set(_OVERWRITE, mode)
        found = written.get
        self.clear_days(layer, table, days - set(found["days"]) - ({None} if found["undated"] else set()))
        return name

    def replace_range(self, df: DataFrame, layer: str, table: str, start: DateLike,
                      end: DateLike, schema: T.StructType | None = None) -> str:
        """Replace every day from ``start`` to ``end`` inclusive."""
        start, end = as_date(start), as_date(end)
        days = [start + _dt.timedelta(days=i) for i in range((end - start).days + 1)]
        return self.replace_days(df, layer, table, days, schema)

    # serve -----------------------------------------------------------------
    def register_views(self, tables: dict[str, tuple[str, str]] | None = None) -> list[str]:
        """Register tables as temporary views under short names.

        Default: ``silver`` plus the three gold tables, when they exist.
        """
        tables = tables or {
            "silver": ("silver", "readings"),
            "production_daily": ("gold", "production_daily"),
            "mix_daily": ("gold", "mix_daily"),
            "accuracy_daily": ("gold", "accuracy_daily"),
        }
        done = []
        for view, (layer, table) in tables.items():
            if self.exists(layer, table):
                self.spark.table(self.name(layer, table)).createOrReplaceTempView(view)
                done.append(view)
        return done

    def set_property(self, layer: str, table: str, key: str, value: str) -> None:
        """Set a table property (for example before a purge)."""
        self.spark.sql(f"ALTER TABLE {self.name(layer, table)} SET TBLPROPERTIES ('{key}' = '{value}')")

    def properties(self, layer: str, table: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(layer, table)}").collect()
        return {r.key: r.value for r in rows}

    # teardown --------------------------------------------------------------
    def drop(self, layer: str, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(layer, table)} PURGE")

    def drop_all(self) -> None:
        """Purge every table of every layer and drop the namespaces."""
        for layer in LAYERS:
            ns = self.namespace(layer)
            if not self.spark.catalog.databaseExists(ns):
                continue
            for t in self.spark.catalog.listTables(ns):
                if not t.isTemporary:
                    self.spark.sql(f"DROP TABLE IF EXISTS {ns}.{t.name} PURGE")
            self.spark.sql(f"DROP NAMESPACE IF EXISTS {ns}")
