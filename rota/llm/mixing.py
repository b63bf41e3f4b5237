"""Mixing documents from several sources to target shares.

Documents are counted by the set of sources they belong to. A minimum-cost flow
routes the words of each such pattern to the quotas of its sources, where every
further repetition of a document costs more than the one before. Only the
counts per pattern reach the driver; documents are then chosen in Spark by a
seeded hash.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rota.llm.columns import aside
from rota.llm.settled import settled

REPEATS = 3
BUCKETS = 4096
RESULTS = ("mix_size", "mix_source_size", "mix_target", "mix_copies")
HELPERS = ("_pattern", "_first", "_order", "_bucket", "_whole", "_rest", "_share", "_end", "_until")


def shares(sizes: Mapping[str | None, int], weights: Sequence[float], most: float = REPEATS) -> dict[str | None, float]:
    """The target of each source: its share of all words by weight, at most ``most`` times its size.

    Weights go to sources in code point order, null last, and repeat. What a
    full source cannot take is shared again among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    free, rest = list(order), float(sum(sizes.values()))
    while free:
        total = sum(weight[s] for s in free)
        full = [s for s in free if rest * weight[s] / total > most * sizes[s]]
        if not full:
            return targets | {s: rest * weight[s] / total for s in free}
        for s in full:
            targets[s] = float(most * sizes[s])
        rest -= sum(targets[s] for s in full)
        free = [s for s in free if s not in targets]
    return targets


def route(patterns: Mapping[tuple, int], quotas: Mapping[str | None, float], repeats: int = REPEATS) -> dict[tuple, int]:
    """Words to take of each pattern, so that quotas are met at the least cost of repetition.

    ``patterns`` maps a tuple of sources to the words of the documents in just
    these. The n-th use of a word costs n. Successive shortest paths.
    """
    links: dict[object, dict[object, list]] = {}

    def link(a: object, b: object, room: int, cost: int) -> None:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            links.setdefault(x, {})[y] = [r, c]

    for p, size in patterns.items():
        for n in range(1, repeats + 1):
            link("from", ("use", p, n), size, n)
            link(("use", p, n), ("pattern", p), size, 0)
        for s in p:
            link(("pattern", p), ("source", s), repeats * size, 0)
    for s, quota in quotas.items():
        link(("source", s), "to", round(quota), 0)
    height: dict[object, int] = dict.fromkeys(links, 0)
    taken = dict.fromkeys(patterns, 0)
    while links:
        cost, came, heap, count = {"from": 0}, {}, [(0, 0, "from")], 0
        while heap:
            far, _, x = heapq.heappop(heap)
            if far > cost[x]:
                continue
            for y, (room, price) in links[x].items():
                new = far + price + height[x] - height[y]
                if room > 0 and new < cost.get(y, float("inf")):
                    count += 1
                    cost[y], came[y] = new, x
                    heapq.heappush(heap, (new, count, y))
        if "to" not in cost:
            break
        for x, c in cost.items():
            height[x] += min(c, cost["to"])
        for x in height.keys() - cost.keys():
            height[x] += cost["to"]
        path, x = [], "to"
        while x != "from":
            path.append((came[x], x))
            x = came[x]
        flow = min(links[a][b][0] for a, b in path)
        for a, b in path:
            links[a][b][0] -= flow
            links[b][a][0] += flow
    for p, size in patterns.items():
        taken[p] = sum(size - links["from"][("use", p, n)][0] for n in range(1, repeats + 1))
    return taken


def mix(docs: DataFrame, size: Column, sources: Column, weights: Sequence[float], seed: int = 0,
        repeats: int = REPEATS) -> DataFrame:
    """``docs`` with ``mix_size``, ``mix_source_size``, ``mix_target`` and ``mix_copies`` (0 to ``repeats``).

    ``size`` counts a document's words (long, not null) and ``sources`` is the
    array of sources it belongs to; source size and target are those of the
    first. A document of no words gets no copies. Repeated doc_id values are
    chosen together. The driver holds one count per set of sources, so this
    is for up to some thousands of sets. Columns of the four names are replaced.
    ``size`` and ``sources`` can't read columns that HELPERS names.
    """
    return aside(docs.drop(*RESULTS[1:]), HELPERS, lambda d: _mixed(d, size, sources, weights, seed, repeats))


def _mixed(docs: DataFrame, size: Column, sources: Column, weights: Sequence[float], seed: int, repeats: int) -> DataFrame:
    sized = docs.withColumns({"mix_size": size, "_pattern": F.to_json(F.sort_array(F.array_distinct(sources), False)),
                              "_first": F.to_json(F.slice(sources, 1, 1))})
    totals = {r[0]: r[1] for r in sized.groupBy("_pattern").agg(F.sum("mix_size")).collect()}
    patterns = {tuple(json.loads(p)): n for p, n in totals.items()}
    sizes: dict[str | None, int] = {}
    for p, n in patterns.items():
        for s in p:
            sizes[s] = sizes.get(s, 0) + n
    targets = shares(sizes, weights, repeats)
    taken = route(patterns, targets, repeats)
    spark = docs.sparkSession
    plan = spark.createDataFrame(
        [(p, taken[t] // n if n else 0, taken[t] % n if n else 0, taken[t] % n / n if n else 0.0)
         for p, n in totals.items() for t in [tuple(json.loads(p))]],
        "_pattern string, _whole long, _rest long, _share double")
    stats = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes],
                                  "_source string, mix_source_size long, mix_target double")
    stats = stats.withColumn("_first", F.to_json(F.array("_source"))).drop("_source")

    # Beyond its whole copies, a pattern repeats documents in a drawn order until the rest is used up.
    # Large documents are drawn one by one and go first or last, so that small ones fill the rest closely.
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
    large = F.when(F.col("mix_size") * 50 <= F.col("_rest"), 1).when(draw < F.col("_share"), 0).otherwise(2)
    sized = sized.join(F.broadcast(plan), "_pattern").withColumn("_order", large + draw).withColumn(
        "_bucket", F.floor(F.col("_order") * BUCKETS))
    thin = sized.select("doc_id", "mix_size", "_pattern", "_order", "_bucket", "_rest")
    # The order is summed by buckets first, then by document inside the bucket in which it ends.
    before = Window.partitionBy("_pattern").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (thin.groupBy("_pattern", "_bucket", "_rest").agg(F.sum("mix_size").alias("_words"))
               .withColumn("_used", F.coalesce(F.sum("_words").over(before), F.lit(0))))
    ends = buckets.filter("_used < _rest and _used + _words >= _rest").select(
        "_pattern", F.col("_bucket").alias("_end"), (F.col("_rest") - F.col("_used")).alias("_left"))
    inside = Window.partitionBy("_pattern").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    last = (thin.drop("_rest").join(ends, "_pattern").filter("_bucket = _end")
            .withColumn("_sum", F.sum("mix_size").over(inside))
            .filter(F.col("_sum") - F.col("mix_size") / 2 <= F.col("_left"))
            .groupBy("_pattern", "_end").agg(F.max(F.struct("_order", "doc_id")).alias("_until")))
    ends = ends.join(last, ["_pattern", "_end"], "left").select("_pattern", "_end", "_until")
    more = (F.col("_bucket") < F.col("_end")) | ((F.col("_bucket") == F.col("_end")) & F.coalesce(
        F.struct("_order", "doc_id") <= F.col("_until"), F.lit(False)))
    # One row per pattern and per source: sent to the documents, so that these stay where they are.
    return (sized.join(F.broadcast(ends), "_pattern", "left").join(F.broadcast(stats), "_first")
            .withColumn("mix_copies", F.when(F.col("mix_size") == 0, 0).otherwise(
                F.col("_whole") + F.when(more, 1).otherwise(0)).cast("int"))
            .drop(*HELPERS))


def words(text: str = "text") -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document go into a mix in which sources weigh 5, 2 and 1 in turn."""
    docs = settled(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "source", words().alias("size")))
    return mix(docs, F.col("size"), F.array("source"), (5, 2, 1)).select(
        "doc_id", "size", F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"),
        (F.col("mix_copies") * F.col("size")).cast("long").alias("taken"))
