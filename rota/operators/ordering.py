"""Row numbering that spreads large groups over many tasks.

- ``positions`` numbers the distinct rows of a group inside each value of a
  leading column (a due day), and adds the count of the values before it.
- ``number_rows`` numbers a whole table: rows are range-partitioned, numbered
  in their partition, and moved up by the rows of the partitions before it.
- ``running_total`` and ``with_previous`` look back over a whole sorted table in
  the same way, with one carried row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rota.session import checkpointed

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _range_numbered(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    """Rows sorted globally by ``order`` with their partition and in-partition index, checkpointed."""
    # without an explicit count, adaptive execution sizes the range partitions
    spread = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = checkpointed(spread.sortWithinPartitions(*order).withColumn("_rk_mid", F.monotonically_increasing_id()))
    return (ranged
            .withColumn("_rk_part", F.shiftright(F.col("_rk_mid"), _LOCAL_BITS))
            .withColumn("_rk_local", F.col("_rk_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
            .drop("_rk_mid"))


def positions(df: DataFrame, keys: Sequence[str], first: str, order: Sequence[Column],
              out: str = "position") -> DataFrame:
    """Distinct rows of ``df`` numbered 1..n without gaps within each ``keys`` group.

    Rows are ordered by the column ``first``, then by ``order``, which covers
    every other column not in ``keys``; exact repeats collapse to one row. A
    group spans as many tasks as it has values of ``first``.
    """
    w = Window.partitionBy(*keys, first).orderBy(*order)
    rows = (df.withColumn("_rk_rank", F.rank().over(w))
            .withColumn("_rk_row", F.row_number().over(w))
            .withColumn("_rk_in", F.dense_rank().over(w))
            .filter(F.col("_rk_rank") == F.col("_rk_row"))
            .drop("_rk_rank", "_rk_row"))
    before = Window.partitionBy(*keys).orderBy(first).rowsBetween(Window.unboundedPreceding, -1)
    counts = (rows.groupBy(*keys, first).agg(F.max("_rk_in").alias("_rk_n"))
              .withColumn("_rk_before", F.coalesce(F.sum("_rk_n").over(before), F.lit(0))).drop("_rk_n"))
    same = [F.col(f"_rk_{k}").eqNullSafe(F.col(k)) for k in (*keys, first)]
    counts = counts.select("_rk_before", *(F.col(k).alias(f"_rk_{k}") for k in (*keys, first)))
    return (rows.join(counts, same).withColumn(out, (F.col("_rk_before") + F.col("_rk_in")).cast("int"))
            .drop("_rk_in", "_rk_before", *(f"_rk_{k}" for k in (*keys, first))))


def number_rows(df: DataFrame, order: Sequence[Column], out: str, start: Column | int = 0,
                partitions: int | None = None) -> DataFrame:
    """Number all rows of ``df`` start+1, start+2, ... in ``order`` without a single-task window.

    ``order`` must be a total order. ``start`` may be a one-row-per-table value
    such as the last id already used, given as a literal or scalar column.
    """
    ranged = _range_numbered(df, order, partitions)
    counts = ranged.groupBy("_rk_part").agg(F.min("_rk_local").alias("_rk_first"), F.count(F.lit(1)).alias("_rk_n"))
    w = Window.orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: a tiny table, and its window runs on a tiny input
    offsets = counts.withColumn("_rk_before", F.coalesce(F.sum("_rk_n").over(w), F.lit(0))).drop("_rk_n")
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (ranged.join(F.broadcast(offsets), "_rk_part")
            .withColumn(out, (start_col + F.col("_rk_before") + F.col("_rk_local") - F.col("_rk_first") + 1)
                        .cast("long"))
            .drop("_rk_part", "_rk_local", "_rk_first", "_rk_before"))


def _carried(parts: DataFrame, value: Column, out: str) -> DataFrame:
    """``out`` for each partition, from those before it. ``parts`` has one row per partition, so one task is enough."""
    return F.broadcast(parts.select("_rk_part", value.alias(out)))


def running_total(df: DataFrame, order: Sequence[Column], value: str, out: str) -> DataFrame:
    """The sum of ``value`` over all rows up to each one in ``order``, which must be a total order."""
    ranged = _range_numbered(df, order, None)
    inside = Window.partitionBy("_rk_part").orderBy("_rk_local").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, -1)
    before = _carried(ranged.groupBy("_rk_part").agg(F.sum(value).alias("_rk_sum")),
                      F.coalesce(F.sum("_rk_sum").over(earlier), F.lit(0)), "_rk_before")
    return (ranged.withColumn("_rk_sum", F.sum(value).over(inside)).join(before, "_rk_part")
            .withColumn(out, F.col("_rk_before") + F.col("_rk_sum"))
            .drop("_rk_part", "_rk_local", "_rk_before", "_rk_sum"))


def with_previous(df: DataFrame, order: Sequence[Column], fields: Sequence[str], out: str) -> DataFrame:
    """``out``: a struct of ``fields`` of the row before each one in ``order``, a total order; null for the first."""
    ranged = _range_numbered(df.withColumn("_rk_row", F.struct(*fields)), order, None)
    inside = Window.partitionBy("_rk_part").orderBy("_rk_local")
    last = _carried(ranged.groupBy("_rk_part").agg(F.max_by("_rk_row", "_rk_local").alias("_rk_last")),
                    F.lag("_rk_last").over(Window.orderBy("_rk_part")), "_rk_before")
    return (ranged.withColumn("_rk_near", F.lag("_rk_row").over(inside)).join(last, "_rk_part")
            .withColumn(out, F.coalesce("_rk_near", "_rk_before"))
            .drop("_rk_part", "_rk_local", "_rk_row", "_rk_near", "_rk_before"))
