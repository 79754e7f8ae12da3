"""Keep day-partitioned tables current from a stream of readings.

A table of accepted readings keeps one row per key: the one with the lowest ``reading_id``. Each
micro-batch merges its rows into the days it touches there and builds those days of the other tables from it. A table
therefore always equals the batch result over all rows accepted so far, in whatever order and however late files come.

Rows are accepted by their arrival (``ingested_at``) against their own hour, never
against other rows, so a reading dated ahead closes nothing. A batch that runs again after a stop changes nothing.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridlake import schemas
from gridlake.functions.timeutc import utc_date
from gridlake.plans.store import Lakehouse, on_days

DEFAULT_LATENESS = _dt.timedelta(days=3)


@dataclass
class Target:
    """A table to rebuild by day from the table before it in the chain."""

    build: Callable[[DataFrame], DataFrame]
    layer: str
    table: str
    schema: T.StructType


@dataclass
class DayRefresh:
    """``foreachBatch`` handler: merge accepted rows by ``key``, then rebuild the touched days of each target."""

    lake: Lakehouse
    accepted: str
    accept: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...]
    targets: list[Target]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Batches run in a session of their own, which must both write and read.
        lake = Lakehouse(batch.sparkSession, self.lake.location, self.lake.prefix, self.lake.standing)
        rows = self.accept(batch).withColumn("date", utc_date(F.col("datetime"))).select(*schemas.READINGS.fieldNames())
        days = rows.agg(F.collect_set("date")).first()[0]
        if not days:
            return
        lake.ensure("ops", self.accepted, schemas.READINGS)
        known = lake.read("ops", self.accepted, schema=schemas.READINGS).where(on_days(days))
        merged = known.unionByName(rows).groupBy("date", *self.key).agg(
            F.min_by(F.struct(*rows.columns), "reading_id").alias("row")).select("row.*")
        lake.replace_days(merged, "ops", self.accepted, days)
        source = lake.read("ops", self.accepted, schema=schemas.READINGS)
        for target in self.targets:
            lake.replace_days(target.build(source.where(on_days(days))), target.layer, target.table, days, target.schema)
            source = lake.read(target.layer, target.table, schema=target.schema)


def start_refresh(stream: DataFrame, refresh: DayRefresh, checkpoint: str, available_now: bool = True,
                  interval: str = "1 minute") -> StreamingQuery:
    """Start the stream. ``available_now`` takes what has arrived and stops; otherwise it runs at ``interval``."""
    for target in refresh.targets:
        refresh.lake.ensure(target.layer, target.table, target.schema)
    writer = stream.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
