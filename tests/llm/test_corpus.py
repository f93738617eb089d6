"""Corpus operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailcast.llm import (
    byte_strings,
    language_model,
    line_templates,
    mixing,
    ngram_join,
    packing,
    passages,
    quality,
    sharding,
    vector_search,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, family int, mark string, `places` string"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with copies, near copies, shared passages, nulls, empty, long and repeated rows."""
    r = random.Random(5)
    vocabulary = ["".join(r.choice("abcdeéß") for _ in range(r.randint(1, 7))) for _ in range(800)]
    make = lambda n: " ".join(r.choice(vocabulary) for _ in range(n))
    shared = make(60)
    texts = [make(r.randint(5, 200)) for _ in range(60)]
    for i in range(12):
        near = texts[i].split(" ")
        near[r.randrange(len(near))] = "changed"
        texts += [texts[i], " ".join(near), f"{make(30)}\n{shared}  {make(40)}"]
    boiler = "Copyright notice number {} of the made up press, all rights reserved"
    texts = [f"{t}\n{boiler.format(i)}" if i % 4 == 0 else t for i, t in enumerate(texts)]
    texts += [None, None, "", " \n\t ", "one two", "ONE two", "a" * 3000, make(30_000), "x " * 400, "# % & " * 60]
    out = [(i, t, r.choice(["en", "de", None]), "hot" if i % 3 else f"s{i % 5}", 1, "m", "p") for i, t in enumerate(texts)]
    return [*out, out[3], out[3], (None, texts[5], "en", None, 1, "m", "p"), (None, None, None, None, None, None, None), (7, "another text under id seven", "en", "hot", 1, "m", "p")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def distinct(rows):
    return sorted({(-(1 << 63) if i is None else i, t or "") for i, t, *_ in rows})


def test_passages(docs, rows, empty):
    seen, want = set(), {}
    # different texts under one id come in the order of a hash, which matters here only where they share a passage
    for i, text in distinct(rows):
        words = words_of(text)
        gone = set()
        for k in range(len(words) - 19):
            key = tuple(words[k : k + 20])
            if key in seen:
                gone.update(range(k, k + 20))
            seen.add(key)
        want[i, len(words), len(gone)] = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
    got = passages.remove_repeated_passages(docs).collect()
    assert len(got) == len(rows)
    assert {(-(1 << 63) if r.doc_id is None else r.doc_id, r.n_words, r.n_removed): r.kept_text for r in got} == want
    assert passages.remove_repeated_passages(empty).count() == 0


def test_byte_strings(docs, rows, empty):
    texts = [(i, t.encode()) for i, t in distinct(rows)]
    count = Counter(t[k : k + 200] for _, t in texts for k in range(len(t) - 199))
    want = set()
    for i, text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - 199):
            if count[text[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(text, gone) if not g)
        want.add((i, len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept))
    got = byte_strings.remove_repeated_strings(docs).collect()
    assert len(got) == len(rows)
    assert {(-(1 << 63) if r[0] is None else r[0], *r[1:4], bytes(r[4])) for r in got} == want
    assert byte_strings.remove_repeated_strings(empty).count() == 0


@pytest.mark.parametrize("block", [5_000, 2])
def test_near_duplicates(docs, rows, empty, block):
    texts = distinct(rows)
    sets = []
    for _, text in texts:
        w = [x.lower() for x in words_of(text)]
        sets.append({tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    want = {(texts[k][0], len(sets[k]), texts[g][0]) for k, g in enumerate(group)}
    got = ngram_join.near_duplicates(docs, block=block).select("doc_id", "n_shingles", "component_id").collect()
    assert len(got) == len(rows)
    assert {(-(1 << 63) if r[0] is None else r[0], r[1], -(1 << 63) if r[2] is None else r[2]) for r in got} == want
    assert ngram_join.near_duplicates(empty).count() == 0


def test_one_document_of_each_group_stays(docs, empty):
    kept = ngram_join.keep_first(docs)
    assert kept.columns == docs.columns
    again = ngram_join.near_duplicates(kept).where("n_shingles > 0")
    assert again.count() == again.select("component_id").distinct().count()
    assert again.count() == ngram_join.near_duplicates(docs).where("n_shingles > 0").select("component_id").distinct().count()
    assert ngram_join.keep_first(empty).count() == 0


def test_template_lines(spark, docs, rows, empty):
    got = line_templates.remove_template_lines(docs)
    assert got.columns == [*docs.columns, "n_lines", "n_removed"] and got.count() == len(rows)
    left = got.where(F.col("text").contains("made up press")).select("doc_id").distinct().collect()
    assert [r.doc_id for r in left] == [0], "the numbered notice stays in its first document only"
    plain = {r.doc_id: r for r in got.where("doc_id in (1, 2)").collect()}
    assert all(plain[i].text == rows[i][1] and plain[i].n_removed == 0 for i in plain)
    assert line_templates.remove_template_lines(empty).count() == 0


def brute_templates(line: str) -> list:
    """Every template of a line as plain tuples; the first of a long line is the line itself."""
    words = line.split()
    n, fields = len(words), [None if re.search("[0-9]", w) else w for w in words]
    if not n:
        return []
    if n < 8:
        return [(10, n, -1, tuple(fields)), *[(10, n, k, tuple(fields[:k] + fields[k + 1 :])) for k in range(1, n) if n > 2]]
    stretch = [4 if i < 3 else (i - 3) * 4 // (n - 3) for i in range(n)]
    return [(2, tuple(words)), *[(10, n, k, tuple(w for w, s in zip(fields, stretch) if s != k)) for k in range(5)]]


@pytest.mark.parametrize("slice_bytes", [8 << 20, 300])
def test_template_lines_by_brute_force(spark, slice_bytes, monkeypatch):
    r = random.Random(9)
    notices = ["Posted by {} in News", "Page {} of 20", "Read the terms of use of this made up press before {} today", "All rights reserved"]
    line = lambda: r.choice([*notices, " ".join(r.choice("abcd") for _ in range(r.randint(1, 12))), ""]).format(r.choice(["Ann", "Bo", "17", "Cy"]))
    rows = [(i // 2 if i % 30 == 0 else i, "\n".join(line() for _ in range(r.randint(1, 9)))) for i in range(240)]
    rows += [rows[5], rows[5], (None, rows[8][1])]
    numbered = distinct(rows)
    where: dict = {}
    for doc in numbered:
        for x in doc[1].split("\n"):
            for key in brute_templates(x):
                where.setdefault(key, set()).add(doc)
    # of different texts under one id, any may come first, so their lines aren't compared
    twice = {i for i, n in Counter(i for i, _ in numbered).items() if n > 1}
    first = {k: min(i for i, _ in docs) for k, docs in where.items()}
    stays = lambda doc, x: not any(len(where[k]) >= k[0] and first[k] != doc[0] for k in brute_templates(x))
    want = {doc: "\n".join(x for x in doc[1].split("\n") if stays(doc, x)) for doc in numbered if doc[0] not in twice}
    send = line_templates.slices
    monkeypatch.setattr(line_templates, "slices", lambda batches: send(batches, limit=slice_bytes))
    df = spark.createDataFrame([(*x, x[1]) for x in rows], "doc_id bigint, text string, before string").repartition(3)
    got = line_templates.remove_template_lines(df).collect()
    assert len(got) == len(rows)
    got = {(-(1 << 63) if x.doc_id is None else x.doc_id, x.before): x.text for x in got}
    assert {k: v for k, v in got.items() if k[0] not in twice} == want


def test_long_lines_go_from_the_second_document_on(spark):
    line = "one long line that two quite different texts share word for word"
    docs = spark.createDataFrame([(1, f"first\n{line}"), (2, f"second\n{line}\nshort line"), (3, "third\nshort line")], "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in line_templates.remove_template_lines(docs).collect()}
    assert got == {1: f"first\n{line}", 2: "second\nshort line", 3: "third\nshort line"}


@pytest.mark.parametrize("line", ["Posted by {} in News", "Posted by {} in the news of this week"])
def test_lines_with_a_changing_name_go(spark, line):
    names = ["Anna", "Ben", "Cleo", "Dan", "Eva", "Finn", "Gus", "Hana", "Ian", "Jo", "Kim", "Lea"]  # made up for the test
    docs = spark.createDataFrame([(i, line.format(x) + f"\n{x}") for i, x in enumerate(names)], "doc_id bigint, text string")
    got = {r.doc_id: r.n_removed for r in line_templates.remove_template_lines(docs).collect()}
    assert got == {i: int(i > 0) for i in range(len(names))}


def test_quality_counts(docs, rows, empty):
    def brute(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        count, inside = Counter(zip(w, w[1:], w[2:])), set()
        for k in range(len(w) - 2):
            if count[tuple(w[k : k + 3])] > 1:
                inside |= {k, k + 1, k + 2}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)

    got = quality.judge(quality.measure(docs)).collect()
    assert sorted((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == sorted(brute(t) for _, t, *_ in rows)
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in got)
    assert not any(r.kept for r in got if r.base_failed or r.n_symbols > 50)
    assert quality.judge(quality.measure(empty)).count() == 0


def test_shards_hold_the_mixture(docs, rows, empty):
    got = sharding.interleave(docs, 4, key=["doc_id", "text"]).toPandas()
    size = got.groupby("shard").slot.agg(["size", "max", "nunique"])
    assert len(got) == len(rows) and size["size"].max() - size["size"].min() <= 1
    assert (size["size"] == size["nunique"]).all() and (size["max"] == size["size"] - 1).all()
    hot = got[got.source == "hot"].groupby("shard").size()
    assert hot.max() - hot.min() <= 2
    assert sharding.interleave(empty, 4).count() == 0


def test_small_sources_are_spread_over_all_shards(spark):
    rows = spark.range(8000).selectExpr("id as doc_id", "if(id < 4000, 'hot', concat('one', id)) as source")
    small = sharding.interleave(rows, 16).where("source != 'hot'").groupBy("shard").count().toPandas()
    assert len(small) == 16 and small["count"].between(200, 300).all()


def test_budget_goes_to_siblings_first(spark):
    leaves = [("=a", "=x", 10.0), ("=a", "=y", 1000.0), ("=b", "=x", 1000.0)]
    leaves = spark.createDataFrame(leaves, "_level0 string, _level1 string, supply double")
    got = {(r._level0, r._level1): round(r.got, 6) for r in mixing.budgets(leaves, 2, [{}, {}], 200.0).collect()}
    assert got == {("=a", "=x"): 10, ("=a", "=y"): 90, ("=b", "=x"): 100}
    got = {(r._level0, r._level1): round(r.got, 6) for r in mixing.budgets(leaves, 2, [{"a": 99.0}, {}], 1500.0).collect()}
    assert got == {("=a", "=x"): 10, ("=a", "=y"): 1000, ("=b", "=x"): 490}


def test_mixture_draws_whole_epochs_and_a_prefix(docs, rows, empty):
    levels, tokens = {"source": F.col("source")}, F.lit(2)
    drawn = lambda df, share: mixing.mix(df, levels, {}, tokens, share=share, max_epochs=3)
    assert drawn(docs, 9.0).groupBy("epoch").count().orderBy("epoch").collect() == [(k, len(rows)) for k in range(3)]
    got = drawn(docs, 1.0).groupBy("source").count().collect()
    supply = Counter(r[3] for r in rows)
    assert all(r["count"] <= 3 * supply[r.source] for r in got) and sum(r["count"] for r in got) <= len(rows)
    assert drawn(empty, 1.0).count() == 0


def test_best_fit_and_its_bound():
    r = np.random.default_rng(1)
    for high in (200, 900, 2048):
        lengths = r.integers(1, high + 1, 3000)
        sequence, offset = packing.best_fit(lengths, 2048)
        order = np.lexsort((offset, sequence))
        filled = np.bincount(sequence, weights=lengths)
        assert filled.max() <= 2048
        new = np.append(True, np.diff(sequence[order]) > 0)
        assert (offset[order][~new[: len(order)]] == (offset + lengths)[order][:-1][~new[1:]]).all() and (offset[order][new] == 0).all()
        assert packing.fewest(lengths, 2048) <= len(filled) <= packing.fewest(lengths, 2048) * 1.02 + 1


def test_packed_ids_equal_the_tokenizers(docs, rows, empty):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = tokenizers.Tokenizer.from_file(path)
    special = ["one  <|endoftext|> two", "a<|endoftext|>\n b <|endoftext|>"]
    rows = [*rows, *[(10_000 + i, t, "en", "hot", 1, "m", "p") for i, t in enumerate(special)]]
    docs = docs.union(docs.sparkSession.createDataFrame(rows[-2:], SCHEMA))
    want = []
    for i, text, *_ in rows:
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = [0, *range(len(ids) % 2048 or 2048, len(ids) + 1, 2048)]
        want += [(-1 if i is None else i, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    got = packing.pack(packing.pieces(docs, path), part=30).collect()
    assert sorted((-1 if r[0] is None else r[0], *r[1:5]) for r in got) == sorted(want)
    filled = Counter()
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 2048 and len(filled) <= -(-sum(filled.values()) // 2048) + 1
    assert packing.pack(packing.pieces(empty, path)).count() == 0


def test_nearest_vectors(spark):
    r = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in r.integers(-200, 200, 8)]) for i in range(300)]
    vectors += [(300, vectors[4][1]), (350, vectors[4][1]), (400, None), (401, [1.0, None]), (402, [float("nan")] * 8), (None, [1.0] * 8), vectors[9]]
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>")
    got = vector_search.top_k(df, F.col("vec_id") % 50 == 0, 4).collect()
    good = {i: v for i, v in vectors if i is not None and i < 400}
    want = []
    for q in (i for i in good if i % 50 == 0):
        best = sorted((-int(np.dot(good[q], v)), i) for i, v in good.items() if i != q)[:4]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert vector_search.top_k(df.limit(0), F.lit(True)).count() == 0


def test_language_model_beats_word_frequencies(spark, docs, rows, empty):
    r = random.Random(3)
    follow = {w: r.sample(range(60), 2) for w in range(60)}
    texts = []
    for i in range(1500):
        w, text = r.randrange(60), []
        for _ in range(80):
            text.append(f"w{w}")
            w = r.choice(follow[w])
        texts.append((i, " ".join(text)))
    got = language_model.score_texts(spark.createDataFrame(texts, "doc_id bigint, text string")).where("held_out").toPandas()
    assert 100 < len(got) < 200 and (got.score > got.base_score).all()
    assert got.score.sum() > 0.8 * got.base_score.sum()
    assert language_model.score_texts(empty).count() == 0


def test_language_model_counts_and_plain_frequencies(docs, rows):
    fold = lambda text: [w.translate(bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")) for w in words_of(text)] + [None]
    held_out = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 10 == 0
    count = Counter(w for i, t, *_ in rows if not held_out(i) for w in fold(t))
    total, kinds = sum(count.values()), len(count)
    want = []
    for i, t, *_ in rows:
        words = fold(t)
        base = sum(np.log10((count[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words)
        want.append((-1 if i is None else i, held_out(i), len(words), sum(count[w] > 0 for w in words), total, round(base, 5)))
    got = [(-1 if r[0] is None else r[0], *r[1:5], round(r[5], 5)) for r in language_model.score_texts(docs).collect()]
    assert sorted(got) == sorted(want)


def test_gradients_are_added_up_by_row():
    r = np.random.default_rng(0)
    rows = np.minimum(r.geometric(0.01, (4, 3000)), 500)
    gradient = r.normal(size=(3000, 32)).astype(np.float32)
    want = np.zeros((501, 32))
    for x in rows:
        np.add.at(want, x, gradient)
    row, n, total = language_model._sums(rows, gradient)
    assert (n == np.bincount(rows.ravel())[row]).all() and sorted(row) == sorted(set(rows.ravel()))
    assert np.allclose(total, want[row], atol=1e-3)


@pytest.fixture(scope="module")
def word_pairs(spark):
    """1500 words, all equally rare, of which every second follows from the one before."""
    r = random.Random(4)
    texts = [(i, " ".join(f"a{k} b{k}" for k in r.choices(range(750), k=100))) for i in range(3000)]
    return spark.createDataFrame(texts, "doc_id bigint, text string")


def loss(docs):
    """Score of held-out texts as a share of that by word frequency; less is better."""
    got = language_model.score_texts(docs).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    return got[0] / got[1]


def test_language_model_predicts_words_beyond_the_most_frequent(word_pairs):
    assert loss(word_pairs.coalesce(1)) < 0.69


def test_language_model_does_not_depend_on_partitions(word_pairs):
    assert loss(word_pairs.repartition(64)) < 0.69
