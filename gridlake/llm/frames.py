"""Small helpers on Spark DataFrames that the operators share."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.session import ensure_checkpoint_dir

#: Stands for a null id inside an operator.
NO_ID = -(2**63)


def id_and_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The columns ``id`` (null as :data:`NO_ID`) and ``text`` of a table."""
    return docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.col(text).cast("string").alias("text"))


def given_id(column: str | Column = "id") -> Column:
    """The id as it was given: :data:`NO_ID` is null again."""
    return F.nullif(F.col(column) if isinstance(column, str) else column, F.lit(NO_ID))


def stored(frame: DataFrame) -> DataFrame:
    """The same rows, computed now and kept in the shared checkpoint folder."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint(eager=True)


def written(frame: DataFrame) -> DataFrame:
    """The same rows, written as a new table beside the session's checkpoints and read back.

    Later steps read only the columns that they need.
    """
    folder = f"{ensure_checkpoint_dir(frame.sparkSession)}/rows-{uuid.uuid4().hex[:12]}"
    frame.write.option("compression", "zstd").parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def text_volume(docs: DataFrame, text: str = "text") -> int:
    """Bytes of text in a table."""
    return docs.agg(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0


def unused(name: str, frame: DataFrame) -> str:
    """``name``, lengthened until no column of the table has it."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def extended(frame: DataFrame, name: str, kind: str) -> T.StructType:
    """The table's schema with one more column."""
    return T.StructType([*frame.schema, T.StructField(name, T.DataType.fromDDL(kind))])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: tuple[int, int]) -> tuple[pa.Array, np.ndarray]:
    """Texts and labels of at most ``most`` documents with label 0 and with 1, the same ones every time.

    Rows without a label or text are left out. Only the chosen ids travel to the documents.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("id"), F.col(label).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & F.col("id").isNotNull()).distinct()
    ids = [known.where(F.col("label") == c).orderBy(F.xxhash64("id"), "id").limit(most[c]) for c in (0, 1)]
    rows = (id_and_text(docs).join(F.broadcast(ids[0].union(ids[1])), "id").where("text is not null")
            .select("id", "text", "label").toArrow().sort_by([("id", "ascending"), ("text", "ascending")]))
    return rows["text"].combine_chunks(), rows["label"].to_numpy()
