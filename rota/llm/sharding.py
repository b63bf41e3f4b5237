"""Reproducible shuffling of rows into shards of equal row counts.

Rows are numbered by their id. A keyed Feistel network, which is a permutation
of 0..n-1, gives each number its place in the shuffled order, and the place
gives shard and slot by division. So nothing is sorted by a random key, and
where a row lies can be computed from its number alone.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rota.llm.columns import unused
from rota.operators.ordering import number_rows

ROUNDS = 4


def _pass(place: Column, high: int, low: int, seed: int) -> Column:
    """One run of the network over 0..high*low-1: the halves are shifted by hashes of each other in turn."""
    state = F.struct(F.floor(place / low).cast("long").alias("a"), F.pmod(place, F.lit(low)).alias("b"))

    def step(s: Column, i: Column) -> Column:
        a = F.pmod(s["a"] + F.pmod(F.xxhash64(s["b"], i, F.lit(seed)), F.lit(high)), F.lit(high))
        return F.struct(a.alias("a"), F.pmod(s["b"] + F.pmod(F.xxhash64(a, i, F.lit(~seed)), F.lit(low)),
                                             F.lit(low)).alias("b"))

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), state, step, lambda s: s["a"] * low + s["b"])


def permuted(row: Column, rows: int, seed: int = 0) -> Column:
    """The place of ``row`` (long, 0..rows-1) in a shuffled order of the same numbers.

    The network permutes a rectangle of at least ``rows`` numbers. A place
    beyond them goes through it again (cycle walking). Fewer than the square
    root of ``rows`` numbers lie beyond, which bounds the walk, and as few rows walk.
    """
    high = isqrt(max(0, rows - 1)) + 1
    low = max(1, -(-rows // high))
    first = _pass(row, high, low, seed)
    beyond = high * low - rows
    if beyond <= 0:
        return first
    return F.when(first < rows, first).otherwise(F.aggregate(
        F.sequence(F.lit(1), F.lit(beyond)), first,
        lambda p, _: F.when(p < rows, p).otherwise(_pass(p, high, low, seed))))


def assign_shards(docs: DataFrame, shards: int, seed: int = 0, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (0..shards-1) and ``slot`` (from 0, without gaps, in each shard).

    Shards differ by one row at most. The same rows and seed give the same
    result, whatever the files or partitions. Rows are numbered by key, nulls
    first, and those that share one by their other columns, so a key may have
    any number of rows. Columns named shard or slot are replaced.
    """
    docs = docs.drop("shard", "slot")
    content, copy, row = (unused(docs, n) for n in ("_content", "_copy", "_row"))
    others = [c for c, kind in docs.dtypes if "map<" not in kind]  # maps can't be hashed
    # Equal rows may change places; numbering them apart lets a range of them be split.
    told_apart = docs.withColumns({content: F.xxhash64(*others), copy: F.monotonically_increasing_id()})
    numbered = number_rows(told_apart, [F.col(key), F.col(content), F.col(copy)], row)
    place = permuted(F.col(row) - 1, numbered.count(), seed)
    return numbered.withColumn(row, place).withColumns({
        "shard": (F.col(row) % shards).cast("int"), "slot": F.floor(F.col(row) / shards).cast("long"),
    }).drop(content, copy, row)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, with its rows in slot order."""
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in 40 shards of equal row counts, with its size and checksum."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"))
    return assign_shards(docs, 40).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
