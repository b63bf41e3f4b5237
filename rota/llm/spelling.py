"""Spelling variants: words one edit apart, each led back to its most frequent form.

One inserted, deleted or replaced letter changes a word's letter counts by one
letter more, one letter less, or both. So near words have letter-count vectors
at an L1 distance of two at most, and lie in a small box around each other.
The steps, for every pair of equal lengths and of lengths one apart:

1. The upper part of a k-d tree, fitted to a bounded sample of the vocabulary,
   deals all words into cells of some thousand words.
2. Each word goes to its own cell, and asks in every cell that its box touches.
3. In a cell, a k-d tree is followed down to its leaves, and leaves behind
   by box distance most words that ask. Letter order decides about the rest.

The sample only shapes the cells. Every word is searched for in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rota.llm.settled import settled

LETTER_RUNS = "[A-Za-zÀ-ÿ]+"
# Letters share this many counters. The 26 of a to z have one each, others add to these, which keeps distances or lowers them.
COUNTERS = 37
SAMPLE_WORDS = 200_000
CELL_WORDS = 8_192
LEAF_VECTORS = 24
PAIRS_AT_ONCE = 1_000_000

# What a row does in its cell: lie there, or look for near words of its own length, or of one letter more.
HERE, SAME_LENGTH, LONGER = 0, 1, 2
EDITS = {HERE: (0, 0), SAME_LENGTH: (1, 1), LONGER: (1, 0)}  # letters that the other word has more, and less


def word_runs(docs: DataFrame) -> DataFrame:
    """Every word occurrence of ``docs`` (doc_id, word): runs of Latin letters with A-Z lower-cased; null has none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTER_RUNS), F.lit(0))).alias("word"))
    small = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return runs.select("doc_id", F.when(F.col("word").rlike("[A-Z]"), small).otherwise(F.col("word")).alias("word"))


def _letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each."""
    return np.array(words, f"U{len(words[0])}").view(np.uint32).reshape(len(words), -1)


def _counts(letters: np.ndarray) -> np.ndarray:
    """The letter-count vector of each row."""
    rows, length = letters.shape
    places = (np.arange(rows)[:, None] * COUNTERS + letters % COUNTERS).ravel()
    found = np.bincount(places, minlength=rows * COUNTERS).reshape(rows, COUNTERS)
    return found.astype(np.int8 if length < 128 else np.int32)


def _touches(low: np.ndarray, high: np.ndarray, vectors: np.ndarray, more: int, less: int) -> np.ndarray:
    """Which vectors get into the box low..high with up to ``more`` added and ``less`` removed letters."""
    up = np.maximum(low - vectors, 0).sum(1, dtype=np.int32)
    down = np.maximum(vectors - high, 0).sum(1, dtype=np.int32)
    return (up <= more) & (down <= less)


def _split(vectors: np.ndarray) -> tuple[int, int] | None:
    """(counter, cut) that halve the vectors best along their widest counter; None if all are equal."""
    spread = vectors.var(0, dtype=np.float32)
    axis = int(np.argmax(spread))
    if spread[axis] == 0:
        return None
    values = vectors[:, axis]
    return axis, max(int(np.median(values)), int(values.min()) + 1)


def _grow(vectors: np.ndarray, size: float, cells: Iterator[int]):
    """A tree (counter, cut, below, from cut on) whose leaves are cell numbers."""
    cut = _split(vectors) if len(vectors) > size else None
    if cut is None:
        return next(cells)
    below = vectors[:, cut[0]] < cut[1]
    return *cut, _grow(vectors[below], size, cells), _grow(vectors[~below], size, cells)


def _deal(tree, vectors: np.ndarray, more: int, less: int) -> Iterator[tuple[int, np.ndarray]]:
    """(cell, rows): every cell that rows of ``vectors`` reach with so many edits."""
    wide = np.iinfo(vectors.dtype).max
    nodes = [(tree, np.zeros(COUNTERS, vectors.dtype), np.full(COUNTERS, wide, vectors.dtype), np.arange(len(vectors)))]
    while nodes:
        node, low, high, rows = nodes.pop()
        rows = rows[_touches(low, high, vectors[rows], more, less)]
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows
            continue
        axis, cut, below, above = node
        below_high, above_low = high.copy(), low.copy()
        below_high[axis], above_low[axis] = cut - 1, cut
        nodes += [(below, low, below_high, rows), (above, above_low, high, rows)]


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    lengths = np.array([len(w) for w in words], np.int64)
    for length in np.unique(lengths):
        yield int(length), np.flatnonzero(lengths == length)


def _to_cells(batches: Iterator[pa.RecordBatch], trees: dict) -> Iterator[pa.RecordBatch]:
    """Each word in its cell, and as a question in all cells that may hold words near it."""
    for batch in batches:
        words = batch.column("word").to_pylist()
        for length, rows in _by_length(words):
            vectors = _counts(_letters([words[i] for i in rows]))
            for role, other in ((HERE, length), (SAME_LENGTH, length), (LONGER, length + 1)):
                if other not in trees:
                    continue
                for cell, found in _deal(trees[other], vectors, *EDITS[role]):
                    part = batch.take(pa.array(rows[found]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), cell, np.int64)), pa.array(np.full(len(found), role, np.int32)),
                         part.column("word"), part.column("n")], ["cell", "role", "word", "n"])


def _near_vectors(points: np.ndarray, asking: np.ndarray, more: int, less: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(asking rows, point rows) within so many edits by letter counts, found down a k-d tree over ``points``."""
    nodes = [(np.arange(len(points)), np.arange(len(asking)))]
    while nodes:
        here, ask = nodes.pop()
        found = points[here]
        ask = ask[_touches(found.min(0), found.max(0), asking[ask], more, less)]
        if not len(ask):
            continue
        cut = _split(found) if len(here) > LEAF_VECTORS else None
        if cut is None:
            for point in here:
                near = ask[_touches(points[point], points[point], asking[ask], more, less)]
                yield near, np.full(len(near), point)
        else:
            below = found[:, cut[0]] < cut[1]
            nodes += [(here[below], ask), (here[~below], ask)]


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each row of ``long`` differs from ``short`` by one letter, replaced or (if it has one more) inserted."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(1) == 1
    before = np.logical_and.accumulate(short == long[:, :-1], 1).sum(1)
    after = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], 1).sum(1)
    return before + after >= short.shape[1]


def _pairs(asking: np.ndarray, points: np.ndarray, more: int, less: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(asking rows, point rows) of words one edit apart. Words with equal letter counts take the tree as one vector."""
    point_vectors, point_class = np.unique(_counts(points), axis=0, return_inverse=True)
    ask_vectors, ask_class = np.unique(_counts(asking), axis=0, return_inverse=True)
    point_order, ask_order = np.argsort(point_class, kind="stable"), np.argsort(ask_class, kind="stable")
    point_first = np.searchsorted(point_class[point_order], np.arange(len(point_vectors) + 1))
    ask_first = np.searchsorted(ask_class[ask_order], np.arange(len(ask_vectors) + 1))
    for a, p in _near_vectors(point_vectors, ask_vectors, more, less):
        wide = np.diff(point_first)[p]
        sizes = np.diff(ask_first)[a] * wide
        ends = np.cumsum(sizes)
        for start in range(0, int(ends[-1]) if len(ends) else 0, PAIRS_AT_ONCE):
            place = np.arange(start, min(start + PAIRS_AT_ONCE, int(ends[-1])))
            pair = np.searchsorted(ends, place, "right")
            inside = place - (ends - sizes)[pair]
            x = ask_order[ask_first[a[pair]] + inside // wide[pair]]
            y = point_order[point_first[p[pair]] + inside % wide[pair]]
            good = _one_edit(asking[x], points[y])
            yield x[good], y[good]


def _search_cell(rows: pd.DataFrame) -> pd.DataFrame:
    """(word, near, near_n) for every word of the cell and every question to it."""
    here = rows[rows["role"] == HERE]
    found = [pd.DataFrame({"word": here["word"][:0], "near": here["word"][:0], "near_n": here["n"][:0]})]
    for role in (SAME_LENGTH, LONGER):
        ask = rows[rows["role"] == role]
        if not len(here) or not len(ask):
            continue
        for x, y in _pairs(_letters(ask["word"].tolist()), _letters(here["word"].tolist()), *EDITS[role]):
            a, b = ask.iloc[x], here.iloc[y]
            found.append(pd.DataFrame({"word": a["word"].values, "near": b["word"].values, "near_n": b["n"].values}))
            if role == LONGER:
                found.append(pd.DataFrame({"word": b["word"].values, "near": a["word"].values, "near_n": a["n"].values}))
    return pd.concat(found)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n): all ordered pairs of words in ``vocabulary`` (word, n) that are one edit apart.

    Words are distinct and not empty. Each of a pair is listed with the other
    one and its count.
    """
    total = vocabulary.count()
    step = -(-total // SAMPLE_WORDS) or 1
    sample = [r.word for r in vocabulary.filter(F.pmod(F.xxhash64("word"), F.lit(step)) == 0).select("word").collect()]
    cells = iter(range(total + len(sample) + 2))
    trees = {length: _grow(_counts(_letters([sample[i] for i in rows])), max(8, CELL_WORDS / step), cells)
             for length, rows in _by_length(sample)}
    for length, in vocabulary.select(F.length("word")).distinct().collect():
        trees.setdefault(length, next(cells))  # too rare for the sample
    dealt = vocabulary.select("word", "n").mapInArrow(
        partial(_to_cells, trees=trees), "cell long, role int, word string, n long")
    return dealt.groupBy("cell").applyInPandas(_search_cell, "word string, near string, near_n long")


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The words of ``words`` (word: one row per occurrence) and the more usual word each may be a spelling of.

    Counted are words of ``min_length`` code points or more that occur
    ``min_count`` times or more; null is no word. The ``form`` of a word is the
    most frequent one among the words one edit away (of equal ones the first in
    code-point order), if it occurs at least ``ratio`` times as often.

    Returns word, form, root (the end of the chain of forms; the word itself
    without one), n, n_near (number of words one edit away) and form_n.
    """
    vocabulary = settled(words.filter(F.length("word") >= max(1, min_length)).groupBy("word")
                         .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count))
    near = near_words(vocabulary).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    forms = settled(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")))
    # Counts grow along a chain by ``ratio`` each time, so chains are short; each round halves them.
    roots = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = settled(roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = further.drop("next")
        if further.filter("next is not null").isEmpty():
            break
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
