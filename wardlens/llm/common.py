"""Helpers shared by the corpus operators: stored tables, size-checked broadcasts, gapless numbering."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.session import new_work_dir

# A side of a join is broadcast only when its measured size stays below this.
BROADCAST_BYTES = 64 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Cuts the lineage, so a lost executor costs a re-read and not a recomputation.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, row_bytes: int | Column) -> DataFrame:
    """``df`` marked for broadcast if the sum of ``row_bytes`` over its rows is below the bound, else as it is.

    Unmarked sides are joined by a shuffle, with the same result.  ``df`` should be a stored table,
    as its rows are read here.
    """
    size = df.agg(F.sum(F.lit(row_bytes).cast("long"))).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def in_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices with about ``size`` bytes in ``column``, one row at least.

    Bounds the memory of a task that makes many objects of each row.
    """
    for batch in batches:
        start = 0
        while start < len(batch):
            rows = len(batch) - start
            while rows > 1 and batch[column].slice(start, rows).nbytes > size:
                rows = (rows + 1) // 2
            yield batch.slice(start, rows)
            start += rows


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def numbered(df: DataFrame, by: Sequence[str], name: str, lanes: int = 256) -> DataFrame:
    """Number the rows of every group from 0 without gaps, in column ``name``.

    A group is dealt over ``lanes`` by the hash of its rows; each lane is numbered on its own and
    starts where the lanes before it end, so no task has to sort a whole group.  Equal rows are
    counted first and expanded at the end, so a row repeated without bound doesn't fill one lane.
    ``by`` columns must not be null.  The numbering depends only on the rows.
    """
    columns = df.columns
    counted = (
        df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_lane", F.pmod(F.xxhash64(*columns), F.lit(lanes)))
    )
    before = Window.partitionBy(*by).orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    lane_starts = (
        counted.groupBy(*by, "_lane").agg(F.sum("_copies").alias("_rows"))
        .select(*by, "_lane", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_lane_start"))
    )
    within = Window.partitionBy(*by, "_lane").orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)
    return (
        counted.withColumn("_row_start", F.coalesce(F.sum("_copies").over(within), F.lit(0)))
        .join(lane_starts, [*by, "_lane"])
        .withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1)))
        .select(*columns, (F.col("_lane_start") + F.col("_row_start") + F.col("_copy")).alias(name))
    )
