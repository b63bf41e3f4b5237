"""Near-duplicate documents from bottom-k sketches, confirmed on whole shingle sets.

A document's set holds its distinct word shingles, each as a 64-bit hash. Its
sketch is the k smallest hashes. The steps:

1. Documents with equal sets form one class, so exact copies cost nothing more.
2. The retained values of all sketches form inverted lists. The k smallest
   values of a union of two linked sets lie in both sketches with probability
   equal to their similarity, so linked sketches share most of their values
   (see ``shared_values``). That makes the rarest values of each sketch enough
   to meet in a list; values of common passages drop out.
3. Each list has one central member, its pivot. Lists of one group of copies
   mostly agree on it, so a document has few pivots, and two linked documents
   have at least one in common.
4. Every set is compared with those of its pivots, and reduced to its difference
   from each. Members linked to a pivot are together already. Another link needs
   two differences that overlap by more than half, so it is found through the
   rarer part of each (see ``_beginnings``), and confirmed exactly.
5. A common passage may join many groups of copies under one pivot. Their
   differences then form lists with pivots of their own, for all groups at once
   (see ``_compared``).

So a group of n near copies costs about n comparisons, not n squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rota.llm.components import connected_components
from rota.llm.settled import settled_table
from rota.llm.words import BY_SPACE, lists, word_slices

SKETCH = 48

# NUL belongs to words here. It takes the place of a byte that UTF-8 never uses, as 0 marks white space.
WORDS = BY_SPACE.copy()
WORDS[0] = 0xFF

# Pairs to look at per member of a pivot above which those not linked to it get others, if at least GROUP members
# are linked to it. Any values give the same links.
CROWDED, GROUP = 50, 20
# Members that must differ from their pivot in a value to make it a frequent one.
FREQUENT = 50


def shared_values(size: int, percent: int) -> int:
    """Values that the sketches of linked sets have in common, at least, of ``size``.

    The number is binomial with the similarity as its probability; this is
    five standard deviations below the mean, so about one link in a million at
    the very threshold, and none well above it, falls below.
    """
    p = percent / 100
    return max(1, int(size * p - 5 * (size * p * (1 - p)) ** 0.5))


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for row, stop, found in word_slices(texts, WORDS):
        hashes, inside = found.shingles(words)
        for a, b in zip(found.first[:-1], found.first[1:]):
            if b - a >= words:
                yield np.unique(hashes[a:b][inside[a:b]].view(np.int64))
            elif b > a:  # fewer words: the whole sequence is the one shingle
                whole = hashes[:0]
                for h in found.hashes[a:b]:
                    whole = (whole if len(whole) else np.array([b - a], np.uint64)) * np.uint64(0xD6E8FEB86659FD93) + h
                yield whole.view(np.int64)
            else:
                yield np.zeros(0, np.int64)


def _sketches(batches: Iterator[pa.RecordBatch], words: int, size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(_sets(batch.column("text"), words))
        prints = [(int(s.sum()), int(np.bitwise_xor.reduce(s * np.int64(0x5851F42D4C957F2D) ^ (s >> 29))))
                  if len(s) else (0, 0) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([p for p, _ in prints], pa.int64()), pa.array([p for _, p in prints], pa.int64()),
             lists([s[:size] for s in sets], pa.int64())], ["doc_id", "n_shingles", "sum", "xor", "sketch"])


def _whole_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), lists(list(_sets(batch.column("text"), words)), pa.int64())],
            ["doc_id", "shingles"])


def _differences(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Each member's exact comparison with its pivot, and the shingles that only one of the two has."""
    for batch in batches:
        linked, distance, size, centre, delta = [], [], [], [], []
        for x, p in zip(batch.column("shingles"), batch.column("pivot_shingles")):
            x, p = np.asarray(x.values), np.asarray(p.values)
            apart = np.setxor1d(x, p, True)
            union = (len(x) + len(p) + len(apart)) // 2
            linked.append(100 * (union - len(apart)) >= percent * union)
            distance.append(len(apart) / union)
            size.append(len(x))
            centre.append(len(p))
            delta.append(apart)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "pivot")), pa.array(linked, pa.bool_()),
             pa.array(distance, pa.float64()), pa.array(size, pa.int64()), pa.array(centre, pa.int64()),
             lists(delta, pa.int64())],
            ["doc_id", "pivot", "linked", "distance", "size", "pivot_size", "delta"])


def _beginnings(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The parts of each member's difference through which its links are found.

    Sets x and y are linked when their symmetric difference is at most
    t * (|x| + |y|), with t = (100 - percent) / (100 + percent). With dx and dy
    their differences from the pivot p, that asks for
    |dx & dy| >= (|dx| + |dy| - t * (|x| + |y|)) / 2. If both are linked to p,
    they are together already. So one, say x, is not: |dx| > t * (|x| + |p|),
    and the overlap is above (|dy| - t * (|y| - |p|)) / 2. Put in one order,
    two lists that overlap by m share a value even without the last m - 1 of
    each. ``known`` is that beginning of y, and ``asked`` that of x against any
    y. As linked sets differ in at most |x| * (100 - percent) / percent values,
    all but that many of either difference are in both, which shortens the
    beginnings of members far from the pivot. ``common`` lists the frequent
    values among the pivot's members, rarest first; they come last.
    """
    t = (100 - percent) / (100 + percent)
    for batch in batches:
        apart, known, asked = [], [], []
        for x, p, linked, delta, common in zip(*(batch.column(c) for c in
                                                 ("size", "pivot_size", "linked", "delta", "common"))):
            x, p, delta = x.as_py(), p.as_py(), np.asarray(delta.values)
            if common.is_valid:
                common = np.asarray(common.values)
                delta = np.concatenate([delta[~np.isin(delta, common)], common[np.isin(common, delta)]])
            shared = int(np.ceil(len(delta) - x * (100 - percent) / percent - 1e-9))
            most = max(shared, int(np.floor((len(delta) - t * (x - p)) / 2 - 1e-9)) + 1)
            least = max(shared, int(np.ceil((len(delta) - t * (x + p)) / 2 - 1e-9)))
            apart.append(len(delta))
            known.append(delta[:max(0, len(delta) - max(1, most) + 1)])
            asked.append(delta[:0] if linked.as_py() else delta[:len(delta) - max(1, least) + 1])
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "pivot", "size", "linked", "distance")),
             pa.array(apart, pa.int64()), lists(known, pa.int64()), lists(asked, pa.int64())],
            ["doc_id", "pivot", "size", "linked", "distance", "apart", "known", "asked"])


def _keys(classes: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, value): the sketch values by which a document meets those it may be linked with."""
    values = classes.select("doc_id", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    kept = (values.join(counts, "value").groupBy("doc_id", "kept")
            .agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("common")))
    # Values that no other sketch holds are the rarest, and take up places first.
    needed = F.floor(F.col("kept") * shared_values(size, percent) / size)
    places = (F.size("common") - needed + 1).cast("int")
    return kept.filter(places > 0).select("doc_id", F.explode(F.slice("common", 1, places)).alias("key")).select(
        "doc_id", "key.value")


def _pivots(keys: DataFrame) -> DataFrame:
    """(doc_id, pivot): each document with the pivots of its lists, the members that share most values with others."""
    counts = keys.groupBy("value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    held = settled_table(keys.join(counts, "value"))
    weights = held.groupBy("doc_id").agg(F.struct(F.sum("n").alias("weight"), "doc_id").alias("order"))
    pivots = held.join(weights, "doc_id").groupBy("value").agg(F.max("order")["doc_id"].alias("pivot"))
    return held.join(pivots, "value").filter("doc_id <> pivot").select("doc_id", "pivot").distinct()


def _crowded(parts: DataFrame) -> DataFrame:
    """(pivot, pairs): pivots whose other members would form many pairs, although they stand for a group of copies."""
    lists = parts.filter("not linked").select("pivot", F.explode("known").alias("value")).groupBy("pivot", "value").count()
    pairs = lists.groupBy("pivot").agg(F.sum(F.col("count") * (F.col("count") - 1)).alias("pairs"))
    sizes = parts.groupBy("pivot").agg(F.count(F.lit(1)).alias("n"), F.count_if("linked").alias("linked"))
    return pairs.join(sizes, "pivot").filter((F.col("pairs") > CROWDED * F.col("n")) & (F.col("linked") >= GROUP)).select("pivot", "pairs")


def _compared(sets: DataFrame, keys: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Differences of all documents from their pivots, and the parts through which links are found.

    Under a crowded pivot, the members that are not linked to it are only
    paired with those that are. Links among them are found in the lists of
    their differences, which get pivots as the first lists did. Linked sets are
    at most 1 - similarity apart, so members over twice as far from the pivot
    have no link to its group. Each round must halve the pairs left; if one
    doesn't, they are looked at one by one.
    """
    members, found, left = [], [], float("inf")
    while True:
        pivots = settled_table(_pivots(keys))
        centres = pivots.select("pivot").distinct().join(sets, F.col("pivot") == F.col("doc_id")).select(
            "pivot", F.col("shingles").alias("pivot_shingles"))
        compared = settled_table(
            sets.join(pivots, "doc_id").join(centres, "pivot").mapInArrow(
                partial(_differences, percent=percent),
                "doc_id long, pivot long, linked boolean, distance double, size long, "
                "pivot_size long, delta array<long>"))
        # Settled, so that the join below may split a pivot with very many members.
        common = settled_table(compared.select("pivot", F.explode("delta").alias("value"))
                         .groupBy("pivot", "value").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > FREQUENT)
                         .groupBy("pivot").agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("common"))
                         .select("pivot", F.col("common.value").alias("common")))
        parts = settled_table(compared.join(common, "pivot", "left").mapInArrow(
            partial(_beginnings, percent=percent),
            "doc_id long, pivot long, size long, linked boolean, distance double, apart long, "
            "known array<long>, asked array<long>"))
        crowded = settled_table(_crowded(parts))
        members.append(compared)
        pairs = crowded.agg(F.sum("pairs")).first()[0] or 0
        if not pairs or pairs > left / 2:
            found.append(parts)
            return reduce(DataFrame.unionByName, members), reduce(DataFrame.unionByName, found)
        left = pairs
        marked = parts.join(crowded.select("pivot", F.lit(True).alias("crowded")), "pivot", "left")
        onward = F.col("crowded").isNotNull() & ~F.col("linked")
        reach = 2 * (100 - percent) / 100 + 1e-9
        none = F.array().cast("array<long>")
        found.append(settled_table(marked.filter(~onward | (F.col("distance") <= reach))
                             .withColumn("known", F.when(onward, none).otherwise(F.col("known"))).drop("crowded")))
        keys = settled_table(marked.filter(onward).select("doc_id", "pivot", F.explode("known").alias("value")).select(
            "doc_id", F.xxhash64("pivot", "value").alias("value")))


def _candidates(parts: DataFrame, percent: int) -> DataFrame:
    """(a, b, pivot): pairs whose differences from one pivot may overlap enough, each once."""
    asked = parts.select("pivot", F.col("doc_id").alias("a"), F.col("size").alias("size_a"),
                         F.col("apart").alias("apart_a"), F.posexplode("asked").alias("at_a", "value"))
    known = parts.select("pivot", F.col("doc_id").alias("b"), F.col("size").alias("size_b"),
                         F.col("apart").alias("apart_b"), F.posexplode("known").alias("at_b", "value"))
    # What two lists share from their first common value on must reach the overlap that a link asks for.
    rest = F.least(F.col("apart_a") - F.col("at_a"), F.col("apart_b") - F.col("at_b"))
    asks = (100 + percent) * (F.col("apart_a") + F.col("apart_b")) - (100 - percent) * (F.col("size_a") + F.col("size_b"))
    return (asked.join(known, ["pivot", "value"]).filter(F.col("a") != F.col("b"))
            .filter(2 * (100 + percent) * rest >= asks)
            .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.min("pivot").alias("pivot")))


def _alike(pairs: DataFrame, sketches: DataFrame, size: int, percent: int) -> DataFrame:
    """``pairs`` (a, b, pivot) whose sketches allow a link: enough of the union's smallest values lie in both."""
    a, b = (sketches.select(F.col("doc_id").alias(c), F.col("sketch").alias(f"sketch_{c}")) for c in "ab")
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, size)
    both = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    return (pairs.join(a, "a").join(b, "b").filter(both >= F.floor(F.size(union) * shared_values(size, percent) / size))
            .select("pivot", "a", "b"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, sketch: int = SKETCH) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more.

    ``docs`` has a unique ``doc_id`` (long) and ``text``; other columns are
    ignored. Words are runs of anything but ASCII white space, with A-Z
    lower-cased. Sets hold shingles of ``words`` words; a text with fewer has
    its whole sequence as one shingle. Null, empty and blank texts have an
    empty set and stay alone.

    Returns one row per document: doc_id, n_shingles, component_id (smallest
    doc_id that links lead to, itself included) and kept (true for that one).
    """
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = settled_table(plain.mapInArrow(
        partial(_sketches, words=words, size=sketch),
        "doc_id long, n_shingles long, sum long, xor long, sketch array<long>"))
    same = ["n_shingles", "sum", "xor"]
    firsts = sketches.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("class_id"))
    classed = settled_table(sketches.drop("sketch").join(firsts, same, "left")
                           .select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")))
    heads = classed.filter("n_shingles > 0 and doc_id = class_id").select("doc_id")
    keys = settled_table(_keys(sketches.select("doc_id", "sketch").join(heads, "doc_id"), sketch, percent))
    several = settled_table(keys.join(keys.groupBy("value").count().filter("count > 1"), "value", "left_semi")
                      .select("doc_id").distinct())
    sets = settled_table(plain.join(several, "doc_id").mapInArrow(
        partial(_whole_sets, words=words), "doc_id long, shingles array<long>"))
    members, parts = _compared(sets, keys, percent)

    left, right = (members.select("pivot", F.col("doc_id").alias(c), F.col("size").alias(f"size_{c}"),
                                  F.col("delta").alias(f"delta_{c}")) for c in "ab")
    apart = F.size("delta_a") + F.size("delta_b") - 2 * F.size(F.array_intersect("delta_a", "delta_b"))
    union = (F.col("size_a") + F.col("size_b") + apart) / 2
    pairs = settled_table(_alike(_candidates(parts, percent), sketches.join(several, "doc_id"), sketch, percent))
    confirmed = (pairs.join(left, ["pivot", "a"]).join(right, ["pivot", "b"])
                 .filter(100 * (union - apart) >= percent * union).select("a", "b"))
    links = members.filter("linked").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b"))
    groups = connected_components(links.unionByName(confirmed)).withColumnRenamed("node", "class_id")
    return (classed.join(groups, "class_id", "left")
            .withColumn("component_id", F.coalesce("component", "class_id"))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near duplicates among ``documents``: three-word shingles, similarity 0.85."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), words=3, percent=85)
