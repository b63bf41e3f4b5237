"""Tokens of two tokenizers aligned by the bytes they cover.

Both tokenizers cut the same bytes. A pointer into the first one's tokens and
one into the second one's walk along each document. At every step the two
tokens pointed at overlap, which is a link. Then the pointer whose token ends first
moves on, or both where the tokens end together, which is a cut between groups.

All documents of a block take their steps at once: NumPy arrays hold the
pointers, and finished documents leave them. Long documents walk in several
places at once, from ends that both tokenizers share.

How often two ids are linked is counted over the whole corpus. A block sends
each pair of ids once, and gets its count back, whatever the number of its
documents that hold the pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rota.llm.settled import settled
from rota.llm.tokens import (BYTE_BPE_FILE, PIECE_BPE_FILE, byte_bpe, byte_bpe_bytes, piece_bpe, piece_bpe_bytes,
                             vocabulary_file)
from rota.llm.words import lists, slices

WALK = 64  # tokens between the places from which a long document is walked, at least


@dataclass
class Aligned:
    """Tokens of some documents back to back, and how they meet."""

    a: np.ndarray         # ids of the first tokenizer
    b: np.ndarray         # ids of the second one
    first_a: np.ndarray   # index of each document's first token in ``a``, and the number of tokens
    first_b: np.ndarray
    link_a: np.ndarray    # overlapping tokens, by index
    link_b: np.ndarray
    cut_a: np.ndarray     # last tokens of groups, by index, ascending
    cut_b: np.ndarray

    def groups(self) -> Iterator[str]:
        """Each document's groups as text: ids of the first tokenizer, '|', ids of the second, ';' between groups."""
        comma, bar, semicolon = _endings()
        text_a, text_b = comma[self.a], comma[self.b]
        text_a[self.cut_a] = bar[self.a[self.cut_a]]
        text_b[self.cut_b] = semicolon[self.b[self.cut_b]]
        group_a = np.searchsorted(self.cut_a, np.arange(len(self.a)))
        group_b = np.searchsorted(self.cut_b, np.arange(len(self.b)))
        texts = np.empty(len(self.a) + len(self.b), object)
        texts[np.arange(len(self.a)) + np.append(0, self.cut_b + 1)[group_a]] = text_a
        texts[np.arange(len(self.b)) + (self.cut_a + 1)[group_b]] = text_b
        first = self.first_a + self.first_b
        for start, end in zip(first[:-1], first[1:]):
            yield "".join(texts[start:end].tolist())[:-1]


@lru_cache(1)
def _endings(ids: int = 1 << 17) -> tuple[np.ndarray, ...]:
    """Every id as text, followed by each of the three marks."""
    return tuple(np.array([f"{i}{mark}" for i in range(ids)], object) for mark in ",|;")


def walk(ends_a: np.ndarray, ends_b: np.ndarray, starts_a: np.ndarray, starts_b: np.ndarray):
    """(links a, links b, cuts a, cuts b) of two tokenizations of the same bytes.

    ``ends_*`` are the byte ends of all tokens; ``starts_*`` the tokens from
    which to walk, ascending, where both begin at the same byte.
    """
    at = np.stack([starts_a, starts_b])
    stop = np.append(starts_a[1:], len(ends_a))
    links, cuts = [at[:, :0]], [at[:, :0]]
    while at.shape[1]:
        links.append(at)
        a, b = ends_a[at[0]], ends_b[at[1]]
        cuts.append(at[:, a == b])
        at = at + np.stack([a <= b, b <= a])
        going = at[0] < stop
        if not going.all():
            at, stop = at[:, going], stop[going]
    links, cuts = np.concatenate(links, 1), np.sort(np.concatenate(cuts, 1), 1)
    return links[0], links[1], cuts[0], cuts[1]


def _starts(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray):
    """Where to walk from: the first tokens of documents, and tokens after an end that both tokenizers share."""
    a = np.arange(WALK, len(ends_a), WALK)
    b = np.searchsorted(ends_b, ends_a[a - 1]) + 1
    same = ends_b[b - 1] == ends_a[a - 1]
    filled = np.flatnonzero(np.diff(first_a))
    a, kept = np.unique(np.concatenate([first_a[filled], a[same]]), return_index=True)
    return a, np.concatenate([first_b[filled], b[same]])[kept]


def align(texts: list[str | None], ranks: bytes, model: bytes) -> Aligned:
    """Both tokenizations of a space and each text, aligned.

    A text is left without tokens if it is null or empty, or if the tokens of
    one tokenizer don't give its bytes, as when it normalises characters.
    """
    full = [t or "" for t in texts]
    bytes_a, bytes_b = byte_bpe_bytes(ranks), piece_bpe_bytes(model)
    tokenizer = byte_bpe(ranks)
    ids_a = [tokenizer.encode_ordinary(" " + t) if t else [] for t in full]
    ids_b = piece_bpe(model).encode(full, num_threads=1)
    for i, text in enumerate(full):
        whole = (" " + text).encode() if text else b""
        if b"".join([bytes_b[x] for x in ids_b[i]]) != whole or b"".join([bytes_a[x] for x in ids_a[i]]) != whole:
            ids_a[i] = ids_b[i] = []
    first_a, first_b = (np.cumsum([0, *map(len, ids)]) for ids in (ids_a, ids_b))
    a, b = (np.fromiter((x for ids in all_ids for x in ids), np.int64) for all_ids in (ids_a, ids_b))
    ends_a, ends_b = (np.cumsum(_lengths(known)[ids]) for known, ids in ((bytes_a, a), (bytes_b, b)))
    return Aligned(a, b, first_a, first_b, *walk(ends_a, ends_b, *_starts(ends_a, ends_b, first_a, first_b)))


def _lengths(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(len, tokens), np.int64, len(tokens))


def _groups(batches: Iterator[pa.RecordBatch], vocabularies) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, stop, _, _ in slices(batch.column("text")):
            part = batch.slice(row, stop - row)
            found = align(part.column("text").to_pylist(), *vocabularies.value)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found.groups(), pa.string())],
                                             ["doc_id", "groups"])


BLOCKS = """doc_id array<{key}>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>,
groups_sha256 array<string>, pairs array<long>, holders array<long>, link_doc array<int>, link_pair array<int>,
link_times array<int>"""


def _blocks(batches: Iterator[pa.RecordBatch], vocabularies) -> Iterator[pa.RecordBatch]:
    """One row per block: its documents, the pairs of ids linked in it, and how often each document holds each."""
    for batch in batches:
        for row, stop, _, _ in slices(batch.column("text")):
            part = batch.slice(row, stop - row)
            found = align(part.column("text").to_pylist(), *vocabularies.value)
            docs = stop - row
            doc = np.searchsorted(found.first_a, found.link_a, "right") - 1
            pairs, pair = np.unique((found.a[found.link_a] << 32) | found.b[found.link_b], return_inverse=True)
            held, times = np.unique(doc * len(pairs) + pair, return_counts=True)
            link_doc, link_pair = np.divmod(held, max(1, len(pairs)))
            cut_doc = np.searchsorted(found.first_a, found.cut_a, "right") - 1
            hashes = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found.groups()]
            numbers = [np.diff(found.first_a), np.diff(found.first_b), np.bincount(cut_doc, minlength=docs),
                       np.bincount(doc, minlength=docs)]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, docs], pa.int32()), part.column("doc_id")),
                 *(lists([n], pa.int64()) for n in numbers), pa.array([hashes], pa.list_(pa.string())),
                 lists([pairs], pa.int64()), lists([np.bincount(link_pair, minlength=len(pairs))], pa.int64()),
                 *(lists([n], pa.int32()) for n in (link_doc, link_pair, times))],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "holders",
                 "link_doc", "link_pair", "link_times"])


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents again, with the corpus-wide counts of their links. ``counts`` lie in the order of ``pairs``."""
    for batch in batches:
        for i in range(batch.num_rows):
            doc, pair, times = (batch.column(c)[i].values.to_numpy() for c in ("link_doc", "link_pair", "link_times"))
            docs = batch.column("doc_id")[i].values
            sums = []
            for c in ("best", "counts"):
                values = batch.column(c)[i].values
                worth = np.zeros(0, np.int64) if values is None else values.to_numpy(zero_copy_only=False).astype(np.int64)
                total = np.zeros(len(docs), np.int64)
                np.add.at(total, doc, worth[pair] * times)
                sums.append(pa.array(total))
            yield pa.RecordBatch.from_arrays(
                [docs, *(batch.column(c)[i].values for c in ("n_a", "n_b", "n_groups", "n_links")), *sums,
                 batch.column("groups_sha256")[i].values],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def _shared(docs: DataFrame, ranks: bytes, model: bytes):
    return docs.select("doc_id", "text"), docs.sparkSession.sparkContext.broadcast((ranks, model))


def token_groups(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """(doc_id, groups): the smallest runs of tokens that cover the same bytes, as text like ``12,7|901;55|4,4``.

    ``docs`` has doc_id and text; ``ranks`` and ``model`` are the contents of a
    byte-level BPE and a piece vocabulary file. Texts without tokens (see
    :func:`align`) have the empty text. Other columns are ignored.
    """
    plain, vocabularies = _shared(docs, ranks, model)
    key = plain.schema["doc_id"].dataType.simpleString()
    return plain.mapInArrow(partial(_groups, vocabularies=vocabularies), f"doc_id {key}, groups string")


def alignment_statistics(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """How the tokens of each document align, against the whole corpus.

    Takes what :func:`token_groups` takes; rows may repeat, and each counts as
    a document. The count of a pair of ids is the number of documents in which
    two such tokens overlap.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links (overlapping
    tokens), n_best (links whose count is the highest of their first id),
    count_sum (over the links) and groups_sha256 (of the text of the groups;
    empty without tokens).
    """
    plain, vocabularies = _shared(docs, ranks, model)
    key = plain.schema["doc_id"].dataType.simpleString()
    blocks = settled(plain.mapInArrow(partial(_blocks, vocabularies=vocabularies), BLOCKS.format(key=key))
                     .withColumn("block", F.monotonically_increasing_id()))
    held = blocks.select("block", F.explode(F.arrays_zip("pairs", "holders")).alias("p")).select(
        "block", F.col("p.pairs").alias("pair"), F.col("p.holders").alias("holders"))
    counts = held.groupBy("pair").agg(F.sum("holders").alias("count"))
    # An id is linked with a part of the other vocabulary at most, which bounds the window.
    of_first = Window.partitionBy(F.shiftright("pair", 32))
    counts = settled(counts.withColumn("best", F.col("count") == F.max("count").over(of_first)))
    back = held.join(counts, "pair").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("pair", "count", "best"))).alias("known")).select(
        "block", F.col("known.count").alias("counts"), F.col("known.best").alias("best"))
    return blocks.drop("pairs", "holders").join(back, "block", "left").mapInArrow(
        _totals, f"doc_id {key}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                 "groups_sha256 string")


def document_alignment(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a piece vocabulary over ``documents``."""
    return alignment_statistics(spark.read.parquet(f"{tables}/documents.parquet"),
                                vocabulary_file(BYTE_BPE_FILE, tokenizers), vocabulary_file(PIECE_BPE_FILE, tokenizers))
