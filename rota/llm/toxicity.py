"""Toxicity scores that see through disguised spellings.

Disguised words (``1d10t``, ``i d i o t``, ``idiiiot``) are read as the output
of a noisy channel. Each character opens the letters it may stand for, and a
Viterbi search finds the most likely words in that lattice under a language
model of characters, which is counted over all documents. The score comes from
the words of the text and of its restored parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rota.llm.settled import settled
from rota.llm.words import BY_LETTERS, BY_SPACE, Words, lists, mix, run_hashes, slices, split_words

SAMPLE = 20_000   # labelled documents that the classifier is fitted on, at most
COPY_KEYS = 3     # near copies share one of so many keys,
KEY_VALUES = 4    # each made of so many smallest shingles; one alone may be a common phrase

# What a character may stand for besides itself.
LOOKS_LIKE = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SEPARATORS = ".-_*"
SWAP, DROP, REPEAT = log(0.1), log(0.02), log(0.2)  # channel: a look-alike, a dropped separator, a repeated letter

LETTERS = 28  # no letter, a to z, any non-ASCII character
_CODES = np.zeros(256, np.int64)
_CODES[97:123] = _CODES[65:91] = np.arange(1, 27)
_CODES[128:] = 27


def _triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each triple of characters occurs in the texts of a task."""
    total = np.zeros(LETTERS ** 3, np.int64)
    for batch in batches:
        for _, _, data, _ in slices(batch.column("text")):
            c = _CODES[data]
            if len(c) > 2:
                total += np.bincount((c[:-2] * LETTERS + c[1:-1]) * LETTERS + c[2:], minlength=LETTERS ** 3)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["triple", "n"])


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probability of a character after two others, from all texts: [first, second, next]."""
    rows = docs.select("text").mapInArrow(_triples, "triple long, n long").groupBy("triple").agg(
        F.sum("n").alias("n")).toPandas()  # LETTERS ** 3 rows at most
    counts = np.full(LETTERS ** 3, 0.1)
    counts[rows["triple"].to_numpy(np.int64)] += rows["n"].to_numpy(np.float64)
    counts = counts.reshape(LETTERS, LETTERS, LETTERS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(token: str, model: np.ndarray) -> list[str]:
    """The most likely readings of a disguised token (lower case), best first.

    A path holds the letters read so far; those that end in the same two
    letters compete. Separators may be dropped or end a word, and a letter
    that repeats the last one may be dropped. Each separator may part two
    words or none, so tokens with separators get more readings.
    """
    token = token.strip(SEPARATORS)
    best = 8 if any(c in token for c in SEPARATORS + " ") else 3
    chars: dict[tuple[int, int], list[tuple[float, tuple]]] = {(0, 0): [(0.0, ())]}
    for c in token:
        code = int(_CODES[ord(c)]) if ord(c) < 128 else 27
        opens = [(code, c, 0.0)] if code else []
        opens += [(ord(x) - 96, x, SWAP) for x in LOOKS_LIKE.get(c, "")]
        after: dict[tuple[int, int], list[tuple[float, tuple]]] = {}
        for (a, b), paths in chars.items():
            for score, letters in paths:
                for code, x, cost in opens:
                    after.setdefault((b, code), []).append((score + cost + model[a, b, code], (letters, x)))
                    if code == b:
                        after.setdefault((a, b), []).append((score + cost + REPEAT, letters))
                if not opens or c in SEPARATORS or c == " ":
                    after.setdefault((a, b), []).append((score + DROP, letters))
                    after.setdefault((b, 0), []).append((score + model[a, b, 0], (letters, " ")))
        chars = {s: sorted(p, key=lambda x: -x[0])[:best] for s, p in after.items()}
    ends = sorted(((score + model[a, b, 0], letters) for (a, b), paths in chars.items() for score, letters in paths),
                  key=lambda x: -x[0])[:best]
    out = []
    for _, letters in ends:
        text = []
        while letters:
            letters, x = letters
            text.append(x)
        out.append("".join(reversed(text)))
    return out


_LOOKS = np.isin(np.arange(256), [ord(c) for c in LOOKS_LIKE])
_DIGITLIKE = np.isin(np.arange(256), [ord(c) for c in "0134578@+"])
_SEPARATOR = np.isin(np.arange(256), [ord(c) for c in SEPARATORS])


def _disguised(data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, str]]:
    """(text, token) for all that may be a disguised word: look-alikes, threefold letters, inner separators and spaced letters."""
    found = split_words(data, offsets, BY_SPACE)
    d, starts, ends = found.data, found.starts, found.ends
    if not len(starts):
        return []
    letter = (d >= 97) & (d <= 122)
    upto = lambda flags: np.concatenate([[0], np.cumsum(flags)])
    last = np.maximum.accumulate(np.where(letter, np.arange(len(d)), -1))[ends - 1] + 1  # after the last letter
    has = last > starts
    last = np.maximum(last, starts)
    after = np.minimum.accumulate(np.where(letter, np.arange(len(d)), len(d))[::-1])[::-1]
    begin = np.minimum(after[starts], last)  # the first letter
    looks, separators = upto(_LOOKS[d]), upto(_SEPARATOR[d])
    inner = looks[last] > looks[starts]
    follows = (last < ends) & _DIGITLIKE[d[np.minimum(last, len(d) - 1)]]
    threes = np.zeros(len(d), bool)
    threes[2:] = letter[2:] & (d[2:] == d[1:-1]) & (d[2:] == d[:-2])
    threes = upto(threes)
    odd = has & (inner | follows | (threes[ends] > threes[starts]) | (separators[last] > separators[begin]))
    docs = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    out = [(int(docs[i]), d[starts[i]:ends[i]].tobytes().decode("utf-8", "replace")) for i in np.flatnonzero(odd)]
    single = (ends - starts == 1) & (letter | _LOOKS[d])[starts]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], single * (docs + 1), [0]])))
    for a, b in zip(edges[:-1], edges[1:]):
        if single[a] and b - a >= 4:
            letters = d[starts[a:b]].tobytes().decode("ascii")
            out += [(int(docs[a]), letters), (int(docs[a]), " ".join(letters))]  # one word, or several
    return out


def _word_slices(texts: pa.Array, model: np.ndarray, known: dict[str, bytes]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, object]]:
    """(first text, last + 1, word hashes, text of each word, plain words) with restored words after the plain ones."""
    for row, stop, data, offsets in slices(texts):
        plain = split_words(data, offsets, BY_LETTERS)
        restored: list[list[bytes]] = [[] for _ in range(stop - row)]
        for doc, token in _disguised(data, offsets):
            if token not in known:
                if len(known) > 100_000:
                    known.clear()
                known[token] = " ".join(restore(token, model)).encode()
            restored[doc].append(known[token])
        joined = [b" ".join(r) for r in restored]
        more = split_words(np.frombuffer(b"".join(joined), np.uint8), np.cumsum([0, *map(len, joined)]), BY_LETTERS)
        docs = [np.repeat(np.arange(stop - row), np.diff(w.first)) for w in (plain, more)]
        yield row, stop, np.concatenate([plain.hashes, more.hashes]).view(np.int64), np.concatenate(docs), plain


def copy_keys(words: Words) -> np.ndarray:
    """Keys of each text, [key, text]: near copies mostly share one, different texts hardly ever.

    They are made from three-word shingles, or from the whole of a shorter text.
    """
    runs, inside = words.shingles(3)
    keys = np.tile(run_hashes(words.hashes, words.first[:-1], words.first[1:]), (COPY_KEYS, 1))
    long = np.flatnonzero(np.diff(words.first) >= 3)
    if len(long):
        for i in range(COPY_KEYS * KEY_VALUES):
            values = np.where(inside, mix(runs ^ mix(np.full(1, i + 1, np.uint64))), np.uint64(2 ** 64 - 1))
            smallest = np.minimum.reduceat(values, words.first[long])
            before = keys[i // KEY_VALUES, long] if i % KEY_VALUES else np.uint64(0)
            keys[i // KEY_VALUES, long] = mix(before + smallest)
    return keys.view(np.int64)


def _vocabularies(batches: Iterator[pa.RecordBatch], model: object) -> Iterator[pa.RecordBatch]:
    """The distinct words of each text, and the keys that near copies share."""
    known: dict[str, bytes] = {}
    for batch in batches:
        vocabularies, keys = [], []
        for row, stop, hashes, docs, plain in _word_slices(batch.column("text"), model.value, known):
            order = np.argsort(docs, kind="stable")
            vocabularies += [np.unique(w) for w in np.split(hashes[order], np.searchsorted(docs[order], range(1, stop - row)))]
            keys += list(copy_keys(plain).T)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("toxic"), lists(keys, pa.int64()), lists(vocabularies, pa.int64())],
            ["doc_id", "toxic", "keys", "words"])


def _telling(batches: Iterator[pa.RecordBatch], known: object) -> Iterator[pa.RecordBatch]:
    """Texts with those of their words that tell."""
    for batch in batches:
        kept = [np.intersect1d(np.asarray(words.values), known.value, True) for words in batch.column("words")]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), lists(kept, pa.int64())], ["toxic", "words"])


@dataclass
class Classifier:
    """Telling words with their weights, and what two figures made from them say about a text."""

    model: np.ndarray
    words: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # sorted hashes
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    factors: np.ndarray = field(default_factory=lambda: np.array([-5.0, 0.0, 0.0]))

    def figures(self, hashes: np.ndarray, docs: np.ndarray, n: int) -> np.ndarray:
        """For each of n texts: 1, the weight of its most telling word, and the log of how many different ones it has."""
        out = np.zeros((n, 3))
        out[:, 0] = 1
        if len(self.words):
            short = np.zeros(1 << 16, bool)
            short[self.words & 0xFFFF] = True
            maybe = np.flatnonzero(short[hashes & 0xFFFF])
            at = np.minimum(np.searchsorted(self.words, hashes[maybe]), len(self.words) - 1)
            hit = self.words[at] == hashes[maybe]
            pairs = np.unique(np.stack([docs[maybe][hit], at[hit]]), axis=1)
            np.maximum.at(out[:, 1], pairs[0], self.weights[pairs[1]])
            out[:, 2] = np.log1p(np.bincount(pairs[0], minlength=n))
        return out

    def score(self, figures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(figures @ self.factors, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Classifier:
    """Fit a classifier on up to ``sample`` labelled documents, chosen by a hash of doc_id.

    ``labels`` has doc_id and toxic (0 or 1; rows with null are ignored). The
    character model is counted over all of ``docs``. A word tells if far more
    toxic documents hold it than its frequency explains; near copies of a
    document count once. Without labels of both kinds, scores are constant.
    """
    spark = docs.sparkSession
    model = character_model(docs)
    chosen = labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = settled(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    shared = spark.sparkContext.broadcast(model)
    read = settled(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(
        partial(_vocabularies, model=shared), "doc_id long, toxic int, keys array<long>, words array<long>"))
    single = read
    for i in range(COPY_KEYS):
        single = single.withColumn("key", F.col("keys")[i]).dropDuplicates(["key", "toxic"])
    single = settled(single.select("toxic", "words"))
    total, toxic = single.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        share = (toxic + 0.5) / (total + 1) if total else 0.01
        return Classifier(model, factors=np.array([log(share / (1 - share)), 0, 0]))
    rate = toxic / total
    n, t = F.col("n"), F.col("t")
    telling = (single.select("toxic", F.explode("words").alias("word")).groupBy("word")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("t"))
               .withColumn("z", (t - n * rate) / F.sqrt(n * rate * (1 - rate)))
               .filter((t >= 4) & (F.col("z") > 5)).toPandas().sort_values("word"))  # all from ``sample`` documents
    odds = (telling["t"] + rate) / (telling["n"] - telling["t"] + 1 - rate) * (1 - rate) / rate
    fitted = Classifier(model, telling["word"].to_numpy(np.int64), np.log(odds.to_numpy(np.float64)))
    rows = read.select("toxic", "words").mapInArrow(
        partial(_telling, known=spark.sparkContext.broadcast(fitted.words)), "toxic int, words array<long>").collect()  # ``sample`` rows at most
    hashes = np.array([w for r in rows for w in r["words"]], np.int64)
    x = fitted.figures(hashes, np.repeat(np.arange(len(rows)), [len(r["words"]) for r in rows]), len(rows))
    y, w = np.array([r["toxic"] for r in rows], np.float64), np.zeros(3)
    for _ in range(30):  # Newton steps of a logistic regression with a small penalty
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (y - p) - 0.1 * w)
    fitted.factors = w
    return fitted


def _scores(batches: Iterator[pa.RecordBatch], classifier: object) -> Iterator[pa.RecordBatch]:
    known: dict[str, bytes] = {}
    c = classifier.value
    for batch in batches:
        scores = [c.score(c.figures(hashes, docs, stop - row))
                  for row, stop, hashes, docs, _ in _word_slices(batch.column("text"), c.model, known)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.concatenate([np.zeros(0), *scores]))], [*batch.schema.names, "toxicity"])


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1, made from ``text`` alone.

    All other columns are kept, a former toxicity column is replaced. Null and
    empty texts get the score of a text without telling words.
    """
    docs = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(classifier)
    return docs.mapInArrow(partial(_scores, classifier=shared), 
                           StructType([*docs.schema, StructField("toxicity", DoubleType())]))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: one in five, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels that are not held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = score(docs, train(docs, labels.filter(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
