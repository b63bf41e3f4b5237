"""Documents packed into training sequences of a fixed number of tokens.

Best-fit decreasing: the longest pieces go first, each into the open sequence
that it fills best. A segment tree over the remaining capacities finds that
sequence in logarithmic time. Where a piece goes depends on its length alone, so the plan
is made for the number of pieces of each length, and sequences that are
filled alike are planned together. The plan's size depends on the capacity,
never on the documents. Spark then numbers the pieces of each length and
looks up their places.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rota.llm.settled import settled
from rota.llm.tokens import BYTE_BPE_FILE, byte_bpe, vocabulary_file
from rota.llm.words import slices

CAPACITY = 2048
ROWS_AT_ONCE = 200_000  # pieces of one length that one task numbers, about


class OpenSequences:
    """Sequences with room left, by remaining capacity.

    ``tree`` is a segment tree: a leaf for each capacity tells whether such a
    sequence is open, and each inner node whether any leaf below it does.
    """

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.tree = [False] * (2 * self.size)
        self.ranges = defaultdict(list)  # remaining capacity -> [(first sequence, number of sequences)]

    def _mark(self, room: int) -> None:
        node = room + self.size
        self.tree[node] = bool(self.ranges[room])
        while node > 1:
            node //= 2
            self.tree[node] = self.tree[2 * node] or self.tree[2 * node + 1]

    def put(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.ranges[room].append((first, count))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        found = self.ranges[room].pop()
        self._mark(room)
        return found

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of ``length`` or more that is open."""
        node = length + self.size
        if self.tree[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.tree[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node if self.tree[2 * node] else 2 * node + 1
                return node - self.size
            node //= 2
        return None


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts`` pieces of each length (1..capacity), by best-fit decreasing.

    Returns runs (length, first, last, each, sequence, offset): the pieces of
    that length numbered first to last (from 0) go to sequences from
    ``sequence`` on, ``each`` in a row, beginning at ``offset``.
    """
    open_, runs, sequences = OpenSequences(capacity), [], 0
    for length in sorted(counts, reverse=True):
        done, total = 0, counts[length]
        while done < total:
            room = open_.tightest(length)
            if room is None:
                room, first, count = capacity, sequences, -(-(total - done) // (capacity // length))
                sequences += count
            else:
                first, count = open_.take(room)
            # A sequence just filled has the least room, so best fit returns to it while it can.
            each = min(room // length, total - done)
            full = min(count, (total - done) // each)
            runs.append((length, done, done + full * each - 1, each, first, capacity - room))
            done += full * each
            open_.put(room, first + full, count - full)
            open_.put(room - each * length, first, full)
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` (from 0) and ``offset``: their places in sequences of ``capacity`` tokens.

    ``length`` (1 to ``capacity``) is the number of tokens of a piece; other lengths, and
    null, raise an error. Sequences are filled from offset 0 without gaps. Rows
    may repeat. Columns named sequence_id or offset are replaced, all others kept.
    """
    right = F.col("row.length").between(1, capacity)
    rows = settled(pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row")).select(
        "row", F.when(F.coalesce(right, F.lit(False)), F.col("row.length").cast("int"))
        .otherwise(F.raise_error(F.lit("a piece's length is not from 1 to the capacity")).cast("int")).alias("length"),
        F.monotonically_increasing_id().alias("number")))
    # Pieces of a frequent length are numbered in several parts.
    parts = -(-rows.count() // ROWS_AT_ONCE) or 1
    rows = rows.withColumn("part", F.pmod(F.xxhash64("number"), F.lit(parts)))
    counts = settled(rows.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("length").alias("of_length"), F.col("part").alias("of_part"),
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    # One row per length: at most ``capacity``.
    total = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = pieces.sparkSession.createDataFrame(
        best_fit(total, capacity), "run_length int, first long, last long, each long, sequence long, at int")
    inside = F.row_number().over(Window.partitionBy("length", "part").orderBy("number"))
    numbered = rows.withColumn("inside", inside).join(
        starts, (F.col("length") == F.col("of_length")) & (F.col("part") == F.col("of_part"))).select(
        "row", "length", (F.col("start") + F.col("inside") - 1).alias("rank"))
    step = F.col("rank") - F.col("first")
    return numbered.join(F.broadcast(plan), (F.col("length") == F.col("run_length"))
                         & F.col("rank").between(F.col("first"), F.col("last"))).select(
        "row.*", (F.col("sequence") + F.floor(step / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("at") + step % F.col("each") * F.col("length")).cast("long").alias("offset"))


def _cut(batches: Iterator[pa.RecordBatch], vocabulary, capacity: int, end: int) -> Iterator[pa.RecordBatch]:
    tokenizer = byte_bpe(vocabulary.value)
    for batch in batches:
        for row, stop, _, _ in slices(batch.column("text")):
            docs, pieces, starts, lengths, ids = [], [], [], [], []
            for at, text in enumerate(batch.column("text")[row:stop].to_pylist(), row):
                tokens = np.append(tokenizer.encode_to_numpy(text or "", allowed_special="all"), end).astype("<u4")
                cuts = [0, *range((len(tokens) - 1) % capacity + 1, len(tokens) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    docs.append(at)
                    pieces.append(piece)
                    starts.append(a)
                    lengths.append(b - a)
                    ids.append(tokens[a:b].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(docs, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])


def token_pieces(docs: DataFrame, ranks: bytes, capacity: int = CAPACITY, end: int = 0) -> DataFrame:
    """The tokens of ``docs`` (doc_id, text), each document ended by the id ``end``, in pieces of at most ``capacity``.

    Only documents longer than that are cut. All their pieces are full but the
    first. Null and empty texts are the end alone. ``ranks`` is the content of
    a byte-level BPE vocabulary file. Other columns are ignored.

    Returns doc_id, piece (from 0), start (tokens before it), length and ids
    (unsigned 32-bit numbers, little-endian).
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_cut, vocabulary=vocabulary, capacity=capacity, end=end),
        f"doc_id {key}, piece int, start long, length long, ids binary")


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, length, ids): the token ids of whole sequences, from packed pieces with their ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(F.col("parts"), F.lit(b""), lambda all_, part: F.concat(all_, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")).select(
        "sequence_id", "length", joined.alias("ids"))


def packed_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """The place of every piece of ``documents`` in sequences of 2048 tokens, with a checksum of its ids."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    pieces = token_pieces(docs, vocabulary_file(BYTE_BPE_FILE, tokenizers))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
