"""The stages of the corpus pipeline on small made-up documents, odd ones and clashing column names included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

#: Names that the operators use for columns of their own.
CLASHING = ["n_words", "kept", "base_failed", "n_removed", "n_lines", "epoch", "row", "_doc", "_mark", "_row", "mark", "doc", "a.b"]


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(11)
    words = ["".join(r.choice("abcdefgh") for _ in range(r.randint(2, 8))) for _ in range(900)]
    notice = "This notice stands in every text of this made up press"
    texts = [" ".join(r.choice(words) for _ in range(r.randint(60, 150))) + f"\n{notice}" for _ in range(80)]
    texts += [texts[0], "more " + texts[1], None, "", " \n ", notice, "too short", "again " * 300, " ".join(r.choice(words) for _ in range(20_000))]
    rows = [(i, t, r.choice(["en", "de", None]), f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[2], rows[2], (None, None, None, None, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    return df.select("*", *[F.concat(F.lit(c), F.col("doc_id")).alias(c) for c in CLASHING]).repartition(4)


@pytest.mark.parametrize("stage", [f for _, f in pipeline.STAGES[:-1]])
def test_stage_keeps_columns_and_rows_apart(spark, docs, stage):
    got = stage(spark, docs, "")
    assert got.schema.names == docs.schema.names and [f.dataType for f in got.schema] == [f.dataType for f in docs.schema]
    rows = got.collect()
    assert rows and all(r[c] == (None if r.doc_id is None else f"{c}{r.doc_id}") for r in rows for c in CLASHING)
    assert stage(spark, docs.limit(0), "").count() == 0


def test_each_stage_does_its_part(spark, docs):
    ids = lambda df: sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda x: -1 if x is None else x)
    good = pipeline.keep_good_texts(spark, docs, "")
    assert ids(good) == [*range(3), 2, 2, *range(3, 82), 88], "short, empty and repetitive texts go"
    cut = pipeline.drop_template_lines(spark, good, "")
    assert ids(cut) == [i for i in ids(good) if i != 80], "a copy of another text has no line left"
    assert cut.where(F.col("text").endswith("made up press")).select("doc_id").distinct().count() == 1
    assert cut.where("n_chars != length(text)").isEmpty()
    single = pipeline.keep_one_of_similar(spark, cut, "")
    assert ids(single) == [*range(80), 88], "copies, near copies and repeated rows go"
    mixed = pipeline.mix_sources(spark, single, "")
    assert 0 < mixed.count() < 81 and mixed.count() == mixed.select("doc_id").distinct().count()
    packed = pipeline.pack_sequences(spark, mixed, "")
    assert ids(packed.where("piece = 0")) == ids(mixed)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
