"""Spelling variants, packed sequences and token alignment against plain versions. All texts are made up for the tests."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rota.llm import alignment, packing, spelling
from rota.llm.tokens import BYTE_BPE_FILE, PIECE_BPE_FILE, byte_bpe, byte_bpe_bytes, piece_bpe, piece_bpe_bytes, vocabulary_file

TEXTS = ["Hello world, hello <|endoftext|> again", None, "", " ", "a▁b", "ﬁne wörds 日本 🎉 \x00 \n\n x", "same text", "same text",
         "9" * 3000, "long words and more of them " * 400]


@pytest.fixture(scope="module")
def vocabularies():
    return vocabulary_file(BYTE_BPE_FILE), vocabulary_file(PIECE_BPE_FILE)


def table(spark, texts):
    """Rows with columns that clash with names the jobs use themselves."""
    return spark.createDataFrame([(i, t, "x", -1, "y") for i, t in enumerate(texts)],
                                 "doc_id long, text string, row string, length int, sequence_id string")


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_word_runs_keep_accents_and_lower_only_ascii(spark):
    rows = spelling.word_runs(table(spark, ["Élan VITAL, don't x2y", None, "", "1 2"])).collect()
    assert [r.word for r in rows] == ["Élan", "vital", "don", "t", "x", "y"]


def test_spelling_variants_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL_WORDS", 40)  # many cells
    rng = random.Random(4)
    counts = {"".join(rng.choice("abcé") for _ in range(rng.randint(5, 8))): rng.choice((1, 2, 4, 11, 60)) for _ in range(500)}
    counts |= {"a" * 200: 30, "a" * 199: 3, "abababab": 2}
    words = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)], "word string")
    got = {r.word: r for r in spelling.spelling_variants(words, min_length=6, min_count=2).collect()}
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 2}
    assert set(got) == set(kept)
    form = {}
    for w in kept:
        near = [v for v in kept if one_edit(w, v)]
        assert got[w].n == kept[w] and got[w].n_near == len(near)
        best = min(near, key=lambda v: (-kept[v], v), default=None)
        if best and kept[best] >= 5 * kept[w]:
            form[w] = best
        assert (got[w].form, got[w].form_n) == (form.get(w), kept.get(form.get(w)))
    for w in kept:
        root = w
        while root in form:
            root = form[root]
        assert got[w].root == root
    assert len(form) > 20


def test_spelling_variants_of_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def plain_best_fit(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, r in enumerate(rooms) if r >= length]
        if fits:
            rooms[min(fits, key=lambda i: rooms[i])] -= length
        else:
            rooms.append(capacity - length)
    return sorted(rooms)


@pytest.mark.parametrize("seed", range(6))
def test_best_fit_equals_one_piece_at_a_time(seed):
    rng = random.Random(seed)
    lengths = [rng.choice((1, 3, 50, rng.randint(1, 64))) for _ in range(rng.randint(1, 400))]
    filled = Counter()
    for length, first, last, each, sequence, offset in packing.best_fit(dict(Counter(lengths)), 64):
        for i in range(last - first + 1):
            filled[sequence + i // each] += length
    assert sorted(64 - n for n in filled.values()) == plain_best_fit(lengths, 64)


def test_packed_sequences_give_the_tokens_back(spark, vocabularies, monkeypatch):
    monkeypatch.setattr(packing, "ROWS_AT_ONCE", 4)  # frequent lengths in several parts
    docs = table(spark, TEXTS + [None] * 30)
    packed = packing.pack(packing.token_pieces(docs, vocabularies[0], capacity=100).withColumn("part", F.lit("kept")), 100)
    rows = packed.collect()
    assert {r.part for r in rows} == {"kept"}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc = defaultdict(dict)
    for r in rows:
        by_doc[r.doc_id][r.piece] = r
    for doc, text in enumerate(TEXTS):
        pieces = [by_doc[doc][i] for i in range(len(by_doc[doc]))]
        ids = np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [p.start for p in pieces] == np.cumsum([0, *(p.length for p in pieces)])[:-1].tolist()
        assert all(p.length == 100 for p in pieces[1:])
    whole = {r.sequence_id: r for r in packing.sequences(packed).collect()}
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length, r.ids))
    for sequence, parts in places.items():
        parts.sort()
        assert [p[0] for p in parts] == np.cumsum([0, *(p[1] for p in parts)])[:-1].tolist()
        assert whole[sequence].length == sum(p[1] for p in parts) <= 100
        assert whole[sequence].ids == b"".join(p[2] for p in parts)
    assert len(places) == len(plain_best_fit([r.length for r in rows], 100))


def test_packing_rejects_lengths_beyond_the_capacity_and_takes_no_rows(spark):
    assert packing.pack(spark.createDataFrame([], "length int")).count() == 0
    for wrong in (0, 2049, None):
        with pytest.raises(Exception, match="length is not from 1"):
            packing.pack(spark.createDataFrame([(wrong,)], "length int")).collect()


def plain_alignment(text, ranks, model):
    """(groups, links) of one text, token by token."""
    known_a, known_b = byte_bpe_bytes(ranks), piece_bpe_bytes(model)
    a, b = byte_bpe(ranks).encode_ordinary(f" {text}"), piece_bpe(model).encode(text or "")
    whole = f" {text}".encode()
    if not text or any(b"".join(known[i] for i in ids) != whole for known, ids in ((known_a, a), (known_b, b))):
        return "", []
    spans = []
    for known, ids in ((known_a, a), (known_b, b)):
        ends = np.cumsum([len(known[i]) for i in ids]).tolist()
        spans.append(list(zip([0, *ends], ends, ids)))
    links = [(x, y) for s, e, x in spans[0] for t, f, y in spans[1] if max(s, t) < min(e, f)]
    groups, start = [], 0
    for end in sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]}):
        groups.append("|".join(",".join(str(i) for s, e, i in side if start <= s and e <= end) for side in spans))
        start = end
    return ";".join(groups), links


def test_alignment_matches_plain_overlaps(spark, vocabularies):
    texts = [t if t is None else t[:900] for t in TEXTS]
    want = [plain_alignment(t, *vocabularies) for t in texts]
    docs = table(spark, texts).repartition(3)
    assert {r.doc_id: r.groups for r in alignment.token_groups(docs, *vocabularies).collect()} == {
        i: groups for i, (groups, _) in enumerate(want)}
    holders = Counter(pair for _, links in want for pair in set(links))
    highest = defaultdict(int)
    for (a, _), n in holders.items():
        highest[a] = max(highest[a], n)
    rows = alignment.alignment_statistics(docs, *vocabularies).collect()
    assert len(rows) == len(texts)
    for r in rows:
        groups, links = want[r.doc_id]
        assert r.n_groups == (groups.count(";") + 1 if groups else 0) and r.n_links == len(links)
        assert r.n_best == sum(holders[p] == highest[p[0]] for p in links)
        assert r.count_sum == sum(holders[p] for p in links)
        assert bool(r.groups_sha256) == bool(groups) == (r.n_a > 0)


def test_alignment_of_no_documents(spark, vocabularies):
    assert alignment.alignment_statistics(table(spark, ["x"]).limit(0), *vocabularies).count() == 0
