"""Repeated passages across documents, removed everywhere but in their first place.

The shortest runs of several consecutive sentences that have enough words are hashed,
one from each sentence on and one up to each. Together they cover every passage
of several whole sentences with that many words, wherever it stands in a text. A run that occurs more than once marks its
sentences in all places but the first (in order of doc_id, then of the text),
and the marked sentences are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rota.llm.settled import settled
from rota.llm.words import BY_SPACE, lists, run_hashes, slices, split_words


@dataclass(frozen=True)
class Runs:
    """Which runs of sentences count as passages."""

    words: int = 20  # runs with fewer words say too little to count: greetings, footers, short notices
    sentences: int = 2  # a single sentence may well be written twice


def _runs(data: np.ndarray, offsets: np.ndarray, rule: Runs) -> tuple[np.ndarray, ...]:
    """Sentences of some texts and the runs they form.

    Returns the first byte of each sentence (and the end), the index of the
    first sentence of each text (and the end), and for each run its hash, first
    sentence and sentence after the last. A sentence ends with a word that ends
    in a full stop, question or exclamation mark, or at a line break.
    """
    found = split_words(data, offsets, BY_SPACE)
    n = len(found.starts)
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    last = np.isin(found.data[found.ends - 1], list(b".!?"))
    last[:-1] |= lines[found.starts[1:]] > lines[found.ends[:-1]]
    last[found.first[1:][found.first[1:] > 0] - 1] = True
    starts = np.concatenate([[0], np.flatnonzero(last) + 1]) if n else np.zeros(1, np.int64)
    first = np.searchsorted(starts, found.first)
    sentence = np.arange(len(starts) - 1)
    # The sentence after the run that begins here, and the first one of the run that ends here.
    from_here = np.maximum(np.searchsorted(starts, starts[:-1] + rule.words), sentence + rule.sentences)
    up_to_here = np.minimum(np.searchsorted(starts, starts[1:] - rule.words, "right"), sentence + 2 - rule.sentences) - 1
    runs = np.concatenate([
        np.stack([sentence, from_here])[:, from_here <= np.repeat(first[1:], np.diff(first))],
        np.stack([up_to_here, sentence + 1])[:, up_to_here >= np.repeat(first[:-1], np.diff(first))]], axis=1)
    runs = np.stack(np.divmod(np.unique(runs[0] * len(starts) + runs[1]), len(starts)))
    hashes = run_hashes(found.hashes, starts[runs[0]], starts[runs[1]])
    return np.append(found.starts, len(data))[starts], first, hashes.view(np.int64), runs[0], runs[1]


def _hashes(batches: Iterator[pa.RecordBatch], rule: Runs) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = np.asarray(batch.column("doc_id"))
        for row, _, data, offsets in slices(batch.column("text")):
            _, first, hashes, begin, _ = _runs(data, offsets, rule)
            docs = ids[row + np.searchsorted(first, begin, "right") - 1]
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(hashes)], ["doc_id", "run"])


def _cut(batches: Iterator[pa.RecordBatch], rule: Runs) -> Iterator[pa.RecordBatch]:
    """Texts without the sentences of runs listed for them, or seen earlier in the same text."""
    for batch in batches:
        texts, sentences, removed = [], [], []
        listed = batch.column("runs")
        for row, stop, data, offsets in slices(batch.column("text")):
            starts, first, hashes, begin, end = _runs(data, offsets, rule)
            order = np.argsort(begin, kind="stable")
            hashes, begin, end = hashes[order], begin[order], end[order]
            where = np.searchsorted(begin, first)
            raw = data.tobytes()
            for doc in range(stop - row):
                a, b = first[doc], first[doc + 1]
                own = slice(where[doc], where[doc + 1])
                again = np.ones(own.stop - own.start, bool)
                again[np.unique(hashes[own], return_index=True)[1]] = False
                if listed[row + doc].is_valid:
                    again |= np.isin(hashes[own], np.asarray(listed[row + doc].values))
                marks = np.zeros(b - a + 1, np.int64)
                np.add.at(marks, begin[own][again] - a, 1)
                np.add.at(marks, end[own][again] - a, -1)
                gone = np.cumsum(marks[:-1]) > 0
                text = raw[offsets[doc]:offsets[doc + 1]]
                if gone.any():
                    edges = np.append(starts[a:b], offsets[doc + 1])
                    text = raw[offsets[doc]:edges[0]] + b"".join(
                        raw[edges[i]:edges[i + 1]] for i in np.flatnonzero(~gone))
                texts.append(text.decode("utf-8", "replace"))
                sentences.append(int(b - a))
                removed.append(int(gone.sum()))
        texts = pa.array(texts, pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), texts, pa.array(sentences, pa.int64()), pa.array(removed, pa.int64())],
            ["doc_id", "text", "n_sentences", "n_removed"])


def remove_repeats(docs: DataFrame, rule: Runs = Runs()) -> DataFrame:
    """One row per document: doc_id, text without repeated passages, n_sentences and n_removed.

    ``docs`` has a unique doc_id (long) and text; other columns are ignored.
    Words are compared with A-Z lower-cased and white space ignored. The
    document with the smallest doc_id keeps a passage; a copy of a whole
    document ends up empty. Null texts come back as empty ones.
    """
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    runs = plain.mapInArrow(partial(_hashes, rule=rule), "doc_id long, run long")
    # Settled, so that the join below deals out the runs anew and may split one that very many documents share.
    repeated = settled(runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter(
        "first < last").select("run", "first"))
    listed = (runs.join(repeated, "run").filter("doc_id > first").groupBy("doc_id")
              .agg(F.collect_set("run").alias("runs")))
    return plain.join(listed, "doc_id", "left").mapInArrow(
        partial(_cut, rule=rule), "doc_id long, text string, n_sentences long, n_removed long")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the passages that earlier ones hold."""
    return remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
