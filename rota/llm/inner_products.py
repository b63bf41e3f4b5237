"""Exact top-k search by inner product.

Vectors are searched in order of falling length. They are rotated onto the
axes in which the table varies most (its singular vectors), so the first few
coordinates carry most of a product, and the lengths of what is left bound the
rest (Cauchy-Schwarz). A vector whose bound stays below the k-th best score so
far needs no full product, and once the lengths alone do, neither does any
later one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rota.llm.settled import settled

BLOCK = 1024          # vectors that a task looks at together
QUERIES = 4096        # queries sent to the tasks at a time
FIRST = 16            # coordinates of the partial sum


def _matrix(column: pa.Array) -> np.ndarray:
    if not len(column):
        return np.zeros((0, 0))
    return np.asarray(column.flatten()).astype(np.float64).reshape(len(column), -1)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of coordinates, as one row per coordinate and task."""
    total = None
    for batch in batches:
        if len(batch):
            m = _matrix(batch.column("vector"))
            total = m.T @ m if total is None else total + m.T @ m
    if total is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(total)), len(total))), pa.array(np.tile(np.arange(len(total)), len(total))),
             pa.array(total.ravel())], ["i", "j", "value"])


def _search(batches: Iterator[pa.RecordBatch], shared: object, k: int) -> Iterator[pa.RecordBatch]:
    """The k best vectors of this task for every query. Scores are whole numbers, so doubles hold them exactly."""
    ids, queries, axes = shared.value
    turned = queries @ axes
    head, tail = turned[:, :FIRST], np.linalg.norm(turned[:, FIRST:], axis=1)
    length = np.linalg.norm(queries, axis=1)
    best = np.full((len(ids), k), -np.inf)
    who = np.full((len(ids), k), np.iinfo(np.int64).max)
    for batch in batches:
        for start in range(0, len(batch), BLOCK):
            part = batch.slice(start, BLOCK)
            names, m = np.asarray(part.column("vec_id")), _matrix(part.column("vector"))
            worst = best[:, -1]
            slack = 1e-6 * (1 + length)
            open_ = np.flatnonzero(length * np.linalg.norm(m, axis=1).max() + slack >= worst)
            if not len(open_):
                continue
            t = m @ axes
            bound = head[open_] @ t[:, :FIRST].T + np.outer(tail[open_], np.linalg.norm(t[:, FIRST:], axis=1))
            q, v = np.nonzero(bound + slack[open_, None] * 10 >= worst[open_, None])
            asked, inverse = np.unique(q, return_inverse=True)
            # Full products only for queries with a candidate left; all else stays at minus infinity.
            scores = np.full((len(asked), len(names)), -np.inf)
            exact = queries[open_[asked]] @ m.T
            scores[inverse, v] = exact[inverse, v]
            rows = open_[asked]
            scores[ids[rows, None] == names[None, :]] = -np.inf
            all_scores = np.concatenate([best[rows], scores], axis=1)
            all_names = np.concatenate([who[rows], np.broadcast_to(names, scores.shape)], axis=1)
            order = np.lexsort((all_names, -all_scores), axis=1)[:, :k]
            best[rows], who[rows] = np.take_along_axis(all_scores, order, 1), np.take_along_axis(all_names, order, 1)
    q, r = np.nonzero(best > -np.inf)
    yield pa.RecordBatch.from_arrays(
        [pa.array(ids[q]), pa.array(who[q, r]), pa.array(best[q, r].astype(np.int64))], ["query_id", "vec_id", "score"])


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each query the ``k`` vectors of highest inner product: query_id, rank (from 1), vec_id, score.

    Both tables have vec_id (long) and vector (array of whole numbers, all of
    one length). A row is no result for the query of the same vec_id. Ties go
    to the smaller vec_id. Queries are sent to the tasks ``QUERIES`` at a time,
    so their memory does not depend on the number of queries. Empty tables
    give no rows.
    """
    spark = vectors.sparkSession
    length = F.aggregate("vector", F.lit(0).cast("double"), lambda a, x: a + x * x)
    # Every task gets a share of all lengths, longest first, for a high k-th score early on.
    vectors = settled(vectors.select("vec_id", "vector", length.alias("length"))
                      .repartition("vec_id").sortWithinPartitions(F.desc("length"), "vec_id"))
    moments = vectors.mapInArrow(_moments, "i long, j long, value double").groupBy("i", "j").agg(
        F.sum("value").alias("value")).toPandas()  # one row per pair of coordinates
    if moments.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    square = np.zeros((moments["i"].max() + 1,) * 2)
    square[moments["i"], moments["j"]] = moments["value"]
    axes = np.linalg.svd(square)[0]
    blocks = -(-queries.count() // QUERIES)
    results = []
    for block in range(blocks):
        mine = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "vector").toPandas()
        if mine.empty:
            continue
        shared = spark.sparkContext.broadcast(
            (mine["vec_id"].to_numpy(np.int64), np.stack(mine["vector"]).astype(np.float64), axes))
        found = vectors.mapInArrow(partial(_search, shared=shared, k=k), "query_id long, vec_id long, score long")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        results.append(settled(found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
                               .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")))
        shared.unpersist()
    out = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for found in results:
        out = out.unionByName(found)
    return out


def whole_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and vector: each component times ``scale``, rounded down.

    Leaves out vectors that are null or empty, or hold a null, NaN or infinite component.
    """
    x = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    fine = (F.size("vector") > 0) & F.forall("vector", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return x.filter(F.coalesce(fine, F.lit(False))).withColumn(
        "vector", F.transform("vector", lambda v: F.floor(v * scale).cast("long")))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best inner products for every twentieth row of ``embeddings``, against all rows."""
    vectors = whole_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return top_products(vectors, vectors.filter("vec_id % 20 = 0"))
