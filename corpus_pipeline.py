"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, data folder) and returns the documents it
keeps, with the same columns; the last returns token pieces with their place in
a sequence. Between stages the result is written to the shared work folder.

Documents may have more columns than the stages read, of any name: these travel
in one struct, so they can't clash with those that an operator adds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcast.llm import jobs, line_templates, mixing, ngram_join, packing, quality
from retailcast.llm.tables import packed_row, read_table, saved, unpacked_row

#: Share of the remaining tokens that the mixture takes. No document comes twice.
MIXTURE_SHARE = 0.8
#: Columns that the stages read.
READ = ("doc_id", "text", "lang", "source")


def _packed(docs: DataFrame) -> DataFrame:
    return docs.select(*READ, packed_row([c for c in docs.columns if c not in READ]))


def _unpacked(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """``kept``, made from ``_packed(docs)``, with the columns of ``docs``."""
    others = [c for c in docs.columns if c not in READ]
    back = dict(zip(others, unpacked_row(others)))
    return kept.select(*[back.get(c, c) for c in docs.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Texts are stored with their measures, so they are measured once."""
    measured = saved(quality.measure(_packed(docs)), "pipeline-measures")
    return _unpacked(quality.judge(measured).where("kept"), docs)


def drop_template_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without boilerplate lines; documents of which nothing is left go."""
    cut = line_templates.remove_template_lines(_packed(docs))
    left = cut.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return _unpacked(left, docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _unpacked(ngram_join.keep_first(_packed(docs)), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn to the target weights of domains, languages and sources."""
    levels = {"domain": jobs.domain(), "lang": F.col("lang"), "source": F.col("source")}
    return _unpacked(mixing.mix(_packed(docs), levels, jobs.MIXTURE, jobs.n_tokens(), share=MIXTURE_SHARE, max_epochs=1), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their sequence and offset."""
    return packing.pack(packing.pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_template_lines),
    ("near duplicates", keep_one_of_similar),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for k, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if k < len(STAGES) - 1:
            docs = saved(docs, f"pipeline-{name.replace(' ', '-')}")
    return docs
