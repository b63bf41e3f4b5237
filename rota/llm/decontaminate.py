"""Benchmark passages in documents.

A benchmark item is looked for by windows of consecutive words. A window can
only occur where all of its shingles do, so its rarest shingle is enough to
find it: the prefix of length one that containment of the whole set asks for.
The steps:

1. Count in all documents how often each benchmark shingle occurs.
2. Keep the rarest shingle of every window, with its place in the window.
3. List where documents hold such a shingle, with the words around it.
4. Join both lists, keep places where the window fits into the document, and
   compare the words of the window themselves.

A filter of fixed size (``BITS``) tells in one look which shingles of a
document may matter. It is the only thing sent to all tasks; whatever it lets
through is settled by the join, so a larger benchmark changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rota.llm.settled import settled
from rota.llm.words import BY_LETTERS, Words, word_slices

SHINGLE = 5
BITS = 1 << 24


def _filter(hashes: DataFrame) -> np.ndarray:
    """A bit for each value of ``hash`` modulo BITS, as BITS / 8 bytes."""
    slot = F.pmod("hash", F.lit(BITS))
    rows = hashes.groupBy(F.floor(slot / 32).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(slot, F.lit(32)).cast("int"))).alias("bits")).toPandas()
    out = np.zeros(BITS // 32, np.uint32)
    out[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).astype(np.uint32)
    return out


def _passing(hashes: np.ndarray, inside: np.ndarray, bits: np.ndarray) -> np.ndarray:
    slot = (hashes.view(np.int64) % BITS).astype(np.int64)
    return np.flatnonzero((bits[slot >> 5] >> (slot & 31).astype(np.uint32)) & inside)


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Each window of each item: its words, and hash and offset of each of its shingles."""
    for batch in batches:
        out = []
        for row, _, found in word_slices(batch.column("text"), BY_LETTERS):
            for item, a, b in zip(batch.column("item_id")[row:].to_pylist(), found.first[:-1], found.first[1:]):
                size = min(window, b - a)
                if not size:
                    continue
                wide = min(SHINGLE, size)
                hashes = found.shingles(wide)[0].view(np.int64)
                for start in range(a, b - size + 1):
                    text = found.text(start, start + size)
                    out += [(item, text, int(size), int(wide), i, int(hashes[start + i])) for i in range(size - wide + 1)]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("item_id", "words", "size", "wide", "offset", "hash"), r)) for r in out],
            pa.schema([("item_id", pa.string()), ("words", pa.string()), ("size", pa.int64()), ("wide", pa.int64()),
                       ("offset", pa.int64()), ("hash", pa.int64())]))


def _counts(batches: Iterator[pa.RecordBatch], bits: object, sizes: list[int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, found in word_slices(batch.column("text"), BY_LETTERS):
            for wide in sizes:
                hashes, inside = found.shingles(wide)
                values, n = np.unique(hashes[_passing(hashes, inside, bits.value)].view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(n)], ["hash", "n"])


def _places(batches: Iterator[pa.RecordBatch], bits: object, sizes: list[int], window: int) -> Iterator[pa.RecordBatch]:
    """For each document its number of words, and each place of a shingle that may matter with the words around it."""
    kind = pa.struct([("hash", pa.int64()), ("at", pa.int64()), ("before", pa.int64()), ("around", pa.string())])
    for batch in batches:
        counts, places = [], []
        for _, _, found in word_slices(batch.column("text"), BY_LETTERS):
            counts += np.diff(found.first).tolist()
            slice_places: list[list] = [[] for _ in range(len(found.first) - 1)]
            for wide in sizes:
                hashes, inside = found.shingles(wide)
                at = _passing(hashes, inside, bits.value)
                for i, doc in zip(at.tolist(), (np.searchsorted(found.first, at, "right") - 1).tolist()):
                    slice_places[doc].append(_place(found, doc, i, wide, int(hashes[i].view(np.int64)), window))
            places += slice_places
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(places, pa.list_(kind))],
            ["doc_id", "n_words", "places"])


def _place(found: Words, doc: int, at: int, wide: int, value: int, window: int) -> dict:
    first, last = int(found.first[doc]), int(found.first[doc + 1])
    start, stop = max(first, at + wide - window), min(last, at + window)
    return {"hash": value, "at": at - first, "before": at - start, "around": found.text(start, stop)}


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Which words of each document lie in a passage of a benchmark item.

    ``docs`` has a unique doc_id and text, ``benchmark`` item_id and text;
    other columns are ignored. Words are lower-cased runs of ASCII letters,
    digits and non-ASCII characters. An item is looked for by each ``window``
    of consecutive words, or as a whole if it has fewer. Texts that are null or
    have no words hold nothing and are found nowhere.

    Returns one row per document: doc_id, n_words, n_hit (words inside any
    found window), n_items and items (ids of the items found, as sorted strings).
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("item_id is not null")
    windows = settled(items.mapInArrow(
        partial(_windows, window=window),
        "item_id string, words string, size long, wide long, offset long, hash long"))
    sizes = [r[0] for r in windows.select("wide").distinct().collect()]  # at most SHINGLE different ones

    every = spark.sparkContext.broadcast(_filter(windows.select("hash")))
    counts = docs.select("text").mapInArrow(partial(_counts, bits=every, sizes=sizes), "hash long, n long")
    counts = counts.groupBy("hash").agg(F.sum("n").alias("n"))
    rarest = settled(
        windows.join(counts, "hash").groupBy("item_id", "words", "size")
        .agg(F.min(F.struct("n", "hash", "offset")).alias("rare"))
        .select("item_id", "words", "size", "rare.hash", "rare.offset"))

    rare = spark.sparkContext.broadcast(_filter(rarest.select("hash")))
    places = settled(docs.mapInArrow(
        partial(_places, bits=rare, sizes=sizes, window=window),
        "doc_id long, n_words long, places array<struct<hash:long,at:long,before:long,around:string>>"))
    texts = rarest.groupBy("hash", "offset", "words", "size").agg(F.collect_set("item_id").alias("items"))
    held = places.select("doc_id", "n_words", F.explode("places").alias("p")).select("doc_id", "n_words", "p.*")
    fits = (F.col("at") >= F.col("offset")) & (F.col("at") - F.col("offset") + F.col("size") <= F.col("n_words"))
    same = F.slice(F.split("around", " "), (F.col("before") - F.col("offset") + 1).cast("int"), F.col("size").cast("int"))
    found = held.join(texts, "hash").filter(fits).filter(F.concat_ws(" ", same) == F.col("words")).select(
        "doc_id", "items", (F.col("at") - F.col("offset")).alias("start"),
        (F.col("at") - F.col("offset") + F.col("size")).alias("end"))

    earlier = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    hits = (found.withColumn("hit", F.greatest(F.col("end") - reached, F.lit(0))).groupBy("doc_id")
            .agg(F.sum("hit").alias("n_hit"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    return places.select("doc_id", "n_words").join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's words that lie in ten-word windows of ``benchmark`` items."""
    found = find_passages(*(spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
