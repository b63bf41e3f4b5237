"""Corpus jobs against brute-force versions over small rows. All texts and data in them are made up for the tests."""

import hashlib
import re
import textwrap
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rota.llm import (decontaminate, inner_products, licenses, mixing, near_dedup, pii, sharding, span_dedup,
                      toxicity, url_filter, words)
from rota.llm.settled import settled_table

BASE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen".split()


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")


def test_personal_data_spans(spark):
    texts = ["é mail a.b@c.de, x@y", "ip 1.2.3.4 and 1.2.3.256 and 1.2.3.4.5.6.7.8", "4539 1488 0343 6467", "4539 1488 0343 6468",
             "+1 (017) 555-7713.", None, "", "a@b.c_x@d.e", "bank GB82 WEST 1234 5698 7654 32", "9" * 5000, "ssn 123-45-6789", "123-45-6789"]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.pii] for r in pii.find_spans(docs(spark, texts)).collect()}
    assert found[0] == [("email", 7, 15)]
    assert found[1] == [("ip", 3, 10), ("ip", 29, 36), ("ip", 37, 44)]
    assert found[2] == [("card", 0, 19)] and found[3] == []
    assert found[4] == [("phone", 0, 17)]
    assert found[5] == found[6] == found[9] == found[11] == []
    assert found[7] == [("email", 0, 5), ("email", 5, 11)]
    assert [k for k, _, _ in found[8]] == ["iban"] and [k for k, _, _ in found[10]] == ["ssn"]
    clean = {r.doc_id: r.text for r in pii.redact(docs(spark, texts)).collect()}
    assert clean[0] == "é mail [email], x@y" and clean[5] is None and clean[3] == texts[3]


@pytest.mark.parametrize("n", [1, 127, 128, 129, 1000])
def test_positions_of_many_matches_in_one_text(spark, n):
    # Addresses made up for this test, between characters of one to four bytes.
    text = "".join(f"é𝄞 u{i}@mail{i % 7}.example, " for i in range(n))
    found = pii.find_spans(docs(spark, [text])).first().pii
    assert [(s.start, s.end) for s in found] == [m.span() for m in re.finditer(r"u\d+@mail\d\.example", text)]


def test_benchmark_passages_match_brute_force(spark):
    items = [" ".join(BASE), "Tiny item", "the", None, "", " ".join(BASE)]
    texts = ["x " + " ".join(BASE[2:14]).upper() + " y", " ".join(BASE[:9]), "a tiny  item, the the", None, "", ", ".join(BASE * 3)]
    bench = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    windows = {}
    for i, t in enumerate(items):
        w = re.findall("[a-z]+", (t or "").lower())
        for j in range(max(0, len(w) - min(10, len(w)) + 1) if w else 0):
            windows.setdefault(tuple(w[j:j + 10]), set()).add(str(i))
    for row in decontaminate.find_passages(docs(spark, texts), bench).collect():
        w = re.findall("[a-z]+", (texts[row.doc_id] or "").lower())
        spots = [(j, k) for k in windows for j in range(len(w)) if tuple(w[j:j + len(k)]) == k]
        assert row.n_words == len(w)
        assert row.n_hit == len({i for j, k in spots for i in range(j, j + len(k))})
        assert row["items"] == sorted({i for _, k in spots for i in windows[k]})


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " ", "one two", "One  Two", "one"]
    for size in (40, 60, 300):
        base = rng.choice(words, size)
        for _ in range(25):  # near copies with up to eight changed words, some of them chained
            copy = base.copy()
            copy[rng.integers(0, size, rng.integers(0, 9))] = rng.choice(words)
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    top = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((top[a], top[b]))
            top = [low if t == high else t for t in top]
    got = near_dedup.near_duplicates(docs(spark, texts), words=3, percent=85).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == top and [r.n_shingles for r in got] == [len(s) for s in sets]


def components(sets, percent):
    """The smallest index that links lead to, by comparing all pairs."""
    top = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((top[a], top[b]))
            top = [low if t == high else t for t in top]
    return top


def copies_of_forms(groups, size, rng):
    """Groups of near copies that all share one long form; each group fills it in its own way."""
    form = [f"f{i}" for i in range(120)]
    texts = []
    for g in range(groups):
        own = [f"g{g}x{i}" for i in range(60)]
        for _ in range(size):
            copy = np.array(form + own)
            copy[rng.integers(0, len(copy), 3)] = [f"n{i}" for i in rng.integers(0, 10**6, 3)]
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("percent", [50, 70, 80, 90, 100])
def test_links_at_any_similarity_match_all_pairs(spark, percent):
    texts = copies_of_forms(3, 60, np.random.default_rng(percent))
    sets = [{tuple(w[i:i + 3]) for i in range(len(w) - 2)} for w in map(str.split, texts)]
    got = near_dedup.near_duplicates(docs(spark, texts), words=3, percent=percent).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == components(sets, percent)


def test_pairs_grow_with_the_copies_of_a_shared_form(spark, monkeypatch):
    """Several groups in one family cost pairs in proportion to their members, not to the square."""
    counted, candidates = [], near_dedup._candidates

    def counting(*args):
        pairs = candidates(*args)
        counted.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_dedup, "_candidates", counting)
    for size in (150, 300):
        got = near_dedup.near_duplicates(docs(spark, copies_of_forms(3, size, np.random.default_rng(1))), words=3, percent=80)
        assert [r.doc_id for r in got.filter("kept").orderBy("doc_id").collect()] == [0, size, 2 * size]
    assert counted[1] <= 2 * 50 * 3 * 300 and counted[1] <= 3 * max(counted[0], 3 * 150)


def test_groups_with_a_shared_form_are_told_apart_together(spark, monkeypatch):
    """Groups that a common passage ties to each other take fewer rounds than there are groups."""
    rounds, crowded = [], near_dedup._crowded
    monkeypatch.setattr(near_dedup, "_crowded", lambda parts: rounds.append(1) or crowded(parts))
    got = near_dedup.near_duplicates(docs(spark, copies_of_forms(8, 60, np.random.default_rng(2))), words=3, percent=80)
    assert [r.doc_id for r in got.filter("kept").orderBy("doc_id").collect()] == list(range(0, 480, 60))
    assert len(rounds) < 8


def test_rounds_keep_no_guessed_sizes(spark, capsys):
    rows = spark.range(10)
    for _ in range(8):
        rows = settled_table(rows.join(rows.select("id"), "id"))
    rows.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)", capsys.readouterr().out)


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(5)
    m = rng.integers(-20, 20, (300, 24)) * rng.integers(1, 4, (300, 1))
    m[7] = m[8]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], "vec_id long, vector array<long>")
    got = inner_products.top_products(rows, rows.filter("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect()
    want = [(q, r + 1, i, int(m[q] @ m[i])) for q in range(0, 300, 20)
            for r, i in enumerate(sorted((i for i in range(300) if i != q), key=lambda i: (-(m[q] @ m[i]), i))[:5])]
    assert [tuple(r) for r in got] == want
    odd = spark.createDataFrame([(1, None), (2, []), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [-0.01, 1.0])],
                                "vec_id long, embedding array<float>")
    assert [tuple(r) for r in inner_products.whole_vectors(odd).collect()] == [(5, [-1, 64])]


@pytest.mark.parametrize("rows", [1, 2, 7, 100, 1000])
def test_shards_are_a_permutation(spark, rows):
    places = spark.range(rows).select(sharding.permuted(F.col("id"), rows, 4).alias("p")).collect()
    assert sorted(r.p for r in places) == list(range(rows))
    got = sharding.assign_shards(spark.range(rows).select((F.col("id") / 2).cast("long").alias("doc_id")), 4).collect()
    for s in range(4):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(len(range(s, rows, 4))))


def test_shards_do_not_depend_on_partitions_with_one_frequent_key(spark):
    rows = [(None, f"t{i % 40}") for i in range(300)] + [(i, "t") for i in range(100)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    results = [sorted(sharding.assign_shards(table.repartition(n), 7).collect(), key=str) for n in (1, 9)]
    assert results[0] == results[1] and len(results[0]) == 400
    slots = {}
    for r in results[0]:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and {len(s) for s in slots.values()} == {57, 58}


def test_columns_of_any_name_come_back(spark, odd_root):
    names = ["_row", "_Copy", "_content", "_host", "_entries", "_pattern", "_until", "_pii", "_pii_email", "_cut", "toxicity", "mix_copies"]
    table = spark.createDataFrame(
        [(i, f"text number {i} of a@b.example", "s", "http://x.example/", None, *(f"{n}{i}" for n in names)) for i in range(6)],
        "doc_id long, text string, source string, url string, fetched_at timestamp_ntz, " + ", ".join(f"`{n}` string" for n in names))
    want = {tuple(r) for r in table.select("doc_id", *names).collect()}
    changes = spark.createDataFrame([], "domain string, category string, listed boolean, at timestamp_ntz")
    results = [sharding.assign_shards(table, 2), url_filter.blocked_captures(table, changes), pii.find_spans(table), pii.redact(table),
               *(stage(spark, table, odd_root) for _, stage in corpus_pipeline.STAGES if stage != corpus_pipeline.drop_near_duplicates)]
    for result in results:
        assert {tuple(r) for r in result.select("doc_id", *names).collect()} == want
    assert corpus_pipeline.drop_near_duplicates(spark, table, odd_root).select("doc_id", *names).exceptAll(
        table.select("doc_id", *names)).isEmpty()
    mixed = mixing.mix(table, mixing.words(), F.array("source"), (1,))
    assert {(r._pattern, r._until) for r in mixed.collect()} == {(f"_pattern{i}", f"_until{i}") for i in range(6)}


def test_mix_targets_and_overlapping_sources(spark):
    assert mixing.shares({"a": 10, "b": 100, None: 100}, (5, 2, 1)) == {"a": 30.0, "b": 120.0, None: 60.0}
    taken = mixing.route({("a",): 10, ("a", "b"): 10, ("b",): 10}, {"a": 15, "b": 15})
    assert sum(taken.values()) == 30 and max(taken.values()) <= 30
    texts = docs(spark, ["a b c"] * 50 + [None, ""]).withColumn("source", F.when(F.col("doc_id") % 2 == 0, "s"))
    mixed = mixing.mix(texts, mixing.words(), F.array("source"), (3, 1)).collect()
    for source in ("s", None):
        mine = [r for r in mixed if r.source == source]
        assert abs(sum(r.mix_copies * r.mix_size for r in mine) - mine[0].mix_target) <= 3
    assert len(mixed) == 52 and max(r.mix_copies for r in mixed) <= 3


def test_repeated_passages_stay_in_their_first_place(spark):
    passage = "This passage has a first sentence here. Then it has a second one. And a third one ends it all."
    texts = [f"Start one here. {passage} End.", f"Other words come first.\n{passage} Rest of it.", None, "", passage, "A. B. C."]
    got = {r.doc_id: r for r in span_dedup.remove_repeats(docs(spark, texts)).collect()}
    assert got[0].text == texts[0] and got[1].text == "Other words come first.\nRest of it."
    assert got[2].text == got[3].text == got[4].text == "" and got[5].text == texts[5]


def test_repeated_passages_of_short_sentences_but_not_single_ones(spark):
    short = "\n".join(f"item{i}" for i in range(30)) + "\n"
    single = " ".join(BASE * 3) + ".\n"
    texts = [f"First.\n{short}End.", f"Second.\n{short}Close.", f"Third here.\n{single}Yes.", f"Fourth here.\n{single}No."]
    got = {r.doc_id: r.text for r in span_dedup.remove_repeats(docs(spark, texts)).collect()}
    assert [got[i] for i in range(4)] == [texts[0], "Second.\nClose.", *texts[2:]]


def test_repeated_passages_match_all_runs(spark):
    """Every run of several sentences of at least 20 words, tried one by one."""
    rng = np.random.default_rng(8)
    pool = [" ".join(f"w{rng.integers(60)}" for _ in range(rng.integers(1, 16))) + "." for _ in range(14)]
    pieces = [[pool[i] for i in rng.integers(0, 14, rng.integers(0, 12))] for _ in range(60)]
    seen, want = set(), []
    for text in pieces:
        gone, own = set(), set()
        for a in range(len(text)):
            for b in range(a + 2, len(text) + 1):
                run = tuple(text[a:b])
                if len(" ".join(run).split()) >= 20:
                    if run in seen or run in own:
                        gone |= set(range(a, b))
                    own.add(run)
        seen |= own
        want.append([s for i, s in enumerate(text) if i not in gone])
    got = {r.doc_id: r for r in span_dedup.remove_repeats(docs(spark, [" ".join(p) for p in pieces])).collect()}
    assert [got[i].text.split() for i in range(60)] == [" ".join(w).split() for w in want]
    assert sum(r.n_removed for r in got.values()) > 20


def test_nul_is_part_of_words_for_near_duplicates(spark):
    texts = ["a\x00b c d e", "a b c d e", "a\x00b c d e"]
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs(spark, texts), words=3, percent=85).collect()}
    assert [got[i].n_shingles for i in range(3)] == [2, 3, 2] and [got[i].component_id for i in range(3)] == [0, 1, 0]


def test_licenses_in_other_spellings(spark):
    mit = "Copyright (c) 2020 Someone\n\n" + licenses.TEXTS["MIT"].upper().replace("SUBLICENSE", "SUB-LICENCE")
    texts = [mit, "Some code.\nReleased under the MIT Licence!", None, "", "nothing here"]
    got = {r.doc_id: r for r in licenses.find_licenses(docs(spark, texts), licenses.known_licenses(spark)).collect()}
    assert got[0].whole_license == "MIT" and got[1].licenses == ["MIT"] and got[1].whole_license is None
    assert got[2].licenses == got[3].licenses == got[4].licenses == []


def test_licenses_at_any_line_width(spark):
    known = licenses.known_licenses(spark)
    heads = ["", "Copyright (c) 2020 Someone\n\n", "Copyright Someone and others\n\n", "© 2020 Someone\n", "Copyright 2020 Someone. "]
    cases = [(code, head + "\n\n".join(textwrap.fill(" ".join(p.split()), width) for p in text.split("\n\n")))
             for code, text in licenses.TEXTS.items() for width in (40, 60, 72, 78, 80, 100, 10_000) for head in heads]
    cases += [(code, " ".join(text.split())) for code, text in licenses.TEXTS.items()]
    got = {r.doc_id: r.whole_license for r in licenses.find_licenses(docs(spark, [t for _, t in cases]), known).collect()}
    assert [got[i] for i in range(len(cases))] == [code for code, _ in cases]


def test_full_texts_of_all_stored_licenses(spark):
    known = licenses.known_licenses(spark)
    cases = list(licenses.full_texts())
    cases += [(code, "Copyright (c) 2021, Someone\nAll rights reserved.\n\n" + text) for code, text in cases
              if code.startswith("BSD") and text.startswith("Redis")]
    cases += [(code, re.sub(r"(?<=\S)\n *(?=\S)", " ", text)) for code, text in cases
              if code in ("Apache-2.0", "MPL-2.0", "BSD-3-Clause")]
    cases += [("MIT", "MIT License\n\nCopyright (c) 2020 Someone\n\n" + licenses.TEXTS["MIT"]),
              (None, "Copyright (c) 2020 " + "x " * 2_000_000)]
    got = {r.doc_id: r.whole_license for r in licenses.find_licenses(docs(spark, [t for _, t in cases]), known).collect()}
    assert [got[i] for i in range(len(cases))] == [code for code, _ in cases]
    assert {code for code, _ in cases} >= {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "GPL-2.0", "GPL-3.0",
                                       "LGPL-3.0", "AGPL-3.0"}


def test_captures_are_judged_by_the_list_of_their_day(spark):
    changes = spark.sql("""SELECT * FROM VALUES ('Bad.example', 'spam', true, timestamp_ntz'2023-01-10 00:00:00'),
        ('bad.example', 'spam', false, timestamp_ntz'2023-02-10 00:00:00'), (null, 'spam', true, timestamp_ntz'2023-01-01 00:00:00')
        AS t(domain, category, listed, at)""")
    captures = spark.sql("""SELECT id, url, cast(day AS timestamp_ntz) AS fetched_at FROM VALUES
        (1, 'https://u@www.bad.example:80/x', '2023-01-10'), (2, 'http://bad.example', '2023-01-09'),
        (3, 'http://bad.example./', '2023-02-10'), (4, 'http://notbad.example', '2023-01-20'), (5, null, '2023-01-20'),
        (6, '//BAD.example?q', '2023-02-09'), (7, 'http://bad.example', null) AS t(id, url, day)""")
    got = url_filter.blocked_captures(captures, changes).filter("blocked").collect()
    assert sorted(r.id for r in got) == [1, 6]


def test_toxicity_on_held_out_labels(spark, small_root):
    table = spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{small_root}/labels.parquet")
    judge = toxicity.train(table, labels.filter(~toxicity.held_out()))
    assert "idiot" in toxicity.restore("1d10t", judge.model)
    held = toxicity.score(table, judge).join(labels.filter(toxicity.held_out()), "doc_id").collect()
    assert np.mean([(r.toxicity >= 0.5) == (r.toxic == 1) for r in held]) > 0.93
    # Disguised insults made up for this test.
    disguised = ["a m o r o n", "i d i o t m o r o n", "mo-ron", "id.iot", "-mo_r.on-"]
    hashes, at = next((h, at) for _, _, h, at, _ in toxicity._word_slices(pa.array(disguised), judge.model, {}))
    plain = words.split_words(np.frombuffer(b"moron idiot", np.uint8), np.array([0, 11]), words.BY_LETTERS).hashes.view(np.int64)
    assert [[w in hashes[at == i] for w in plain] for i in range(5)] == [
        [True, False], [True, True], [True, False], [False, True], [True, False]]
    none = toxicity.train(table.limit(0), labels.limit(0))
    assert [r.toxicity < 0.5 for r in toxicity.score(docs(spark, [None, "", "i d i o t"]), none).collect()] == [True] * 3


def test_near_copies_share_a_key_and_different_texts_do_not():
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(base), " ".join(base[:-1]), " ".join(f"x{i}" for i in range(200)), "two words", "Two words!", "other words", ""]
    (_, _, found), = words.word_slices(pa.array(texts), words.BY_LETTERS)
    keys = toxicity.copy_keys(found).T
    alike = {(i, j) for i, j in combinations(range(len(texts)), 2) if (keys[i] == keys[j]).any()}
    assert alike == {(0, 1), (3, 4)}
    # The first text of a task has the same place in each task.
    alone = [toxicity.copy_keys(next(words.word_slices(pa.array([t]), words.BY_LETTERS))[2])[:, 0] for t in texts]
    assert np.array_equal(alone, keys)


def test_documents_without_or_with_repeated_ids(spark, odd_root):
    rows = [(None, "alpha beta gamma"), (None, "delta epsilon"), (7, " ".join(BASE)), (7, " ".join(BASE)), (8, "zeta eta")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    once = corpus_pipeline.drop_near_duplicates(spark, table, odd_root)
    key = lambda r: r[1]
    assert sorted(map(tuple, once.collect()), key=key) == sorted(set(rows), key=key)
    assert corpus_pipeline.drop_contaminated(spark, table, odd_root).count() == 5


def test_rows_are_chosen_without_a_shuffle_of_texts(spark, scratch_dir, capsys):
    spark.range(0, 200_000, 1, 3).select(
        F.monotonically_increasing_id().alias("_row"), F.md5(F.col("id").cast("string")).alias("text")).write.parquet(scratch_dir + "/rows")
    rows = spark.read.parquet(scratch_dir + "/rows")
    want = rows.filter("hash(_row) % 3 <> 0")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")  # below the size of the numbers themselves
    try:
        got = corpus_pipeline.chosen(rows, "_row", want.select("_row"))
        got.explain()
        assert "Exchange hashpartitioning" not in capsys.readouterr().out
        assert got.count() == want.count() and got.exceptAll(want).isEmpty()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_mixed_documents_stay_where_they_are(spark, capsys):
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"), (F.col("id") % 3).cast("string").alias("source"))
    mixing.mix(docs, mixing.words(), F.array("source"), (5, 2, 1)).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert joins and not any("SortMergeJoin" in line for line in joins[:2])


def test_pipeline_on_all_documents(spark, odd_root):
    out = corpus_pipeline.run(spark, odd_root)
    counts = [r["count"] for r in out.groupBy("shard").count().collect()]
    assert {"doc_id", "text", "shard", "slot"} <= set(out.columns) and max(counts) - min(counts) <= 1
    empty = spark.read.parquet(f"{odd_root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, odd_root).count() == 0
    assert hashlib.sha256(b"").hexdigest() == pii.personal_data(spark, odd_root).filter("spans = ''").first().base_sha256
