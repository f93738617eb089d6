"""Fill-in-the-middle texts against plain string slicing, made-up odd texts included."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailcast.llm import infilling

SCHEMA = "doc_id bigint, text string, form int, row string, `a.b` string"


@pytest.fixture(scope="module")
def rows():
    r = random.Random(7)
    letters = "ab cé\n\tß漢😀  "
    texts = ["".join(r.choice(letters) for _ in range(r.randint(0, 900))) for _ in range(300)]
    texts += [None, "", "x", "😀", "   ", "has <P> inside", "a <S", "<M>", "é漢" * 40_000, "<" * 600]
    out = [(i, t, 1, "r", "dot") for i, t in enumerate(texts)]
    return [*out, out[3], out[3], (None, "no id here", 1, None, None), (None, None, None, None, None)]


def starts(text: str, unit: str) -> list[int]:
    """Code points at which units begin; the first unit begins with the text."""
    if unit == "char":
        return list(range(len(text)))
    pattern = r"[^\x20\x09-\x0D]+" if unit == "word" else r"(?s)(?:^|(?<=\n))."
    found = [m.start() for m in re.finditer(pattern, text)]
    return [0, *found[1:]] if found else []


def brute(doc_id, text, unit):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    places = [*starts(text, unit), len(text)]
    n = len(places) - 1
    if n == 0:
        places = [0]
    a, b = (places[k] for k in sorted((h[0] % (n + 1), h[1] % (n + 1))))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    p, m, s = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("unit", ["char", "word", "line"])
def test_same_as_slicing(spark, rows, unit):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = infilling.fill_in_middle(docs, unit=unit).withColumn("again", infilling.restored("infilled", "form"))
    assert got.columns == ["doc_id", "row", "a.b", *infilling.ADDED, "again"]
    got = got.collect()
    key = lambda x: (x[0] is None, x[0] or 0, x[-1])
    want = [(i, *brute(i, t, unit), t or "") for i, t, *_ in rows]
    assert sorted(((r.doc_id, *r[3:]) for r in got), key=key) == sorted(want, key=key)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_cuts_in_every_place():
    texts = [b"", "é漢 a😀b".encode() * 200, b"x" * infilling.BLOCK, b"y" * (5 * infilling.BLOCK + 1), b""]
    data = np.frombuffer(b"".join(texts), np.uint8)
    trees = infilling.BlockTrees(data, np.cumsum([0, *map(len, texts)]), "char")
    assert trees.n_units.tolist() == [len(t.decode()) for t in texts]
    for k in range(0, 1301, 7):
        k = np.minimum(k, trees.n_units)
        at, chars = trees.cut(k)
        assert (chars == k).all()
        assert (at - trees.ends[:-1]).tolist() == [len(t.decode()[:c].encode()) for t, c in zip(texts, k.tolist())]


def test_empty_table_and_unknown_unit(spark, rows):
    docs = spark.createDataFrame(rows[:3], SCHEMA)
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0
    with pytest.raises(Exception, match="unit must be"):
        infilling.fill_in_middle(docs, unit="page").collect()
    all_plain = infilling.fill_in_middle(docs, plain=100).select(F.collect_set("form")).first()[0]
    assert all_plain == ["plain"]
