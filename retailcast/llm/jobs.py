"""The corpus jobs: functions of (spark, data folder) over the ``documents``, ``embeddings`` and ``pages`` tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcast.llm import (
    byte_strings,
    infilling,
    language_model,
    line_templates,
    mixing,
    ngram_join,
    packing,
    passages,
    quality,
    sharding,
    url_filter,
    vector_codes,
    vector_search,
)
from retailcast.llm.tables import SPACE, read_table, saved
from retailcast.operators.joins import join_small

#: Weights of the corpus mixture; whatever isn't named weighs 1.
MIXTURE = {"domain": {"web0": 2.0}, "lang": {"en": 3.0}}

#: Verdicts on hosts, their subdomains and paths, whatever their reputation.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Pages count as bad if their host is named after one of these ...
BAD_HOST = r"adult|ads-|bets|casino|pills|porn|spam"
#: ... or if their text insults somebody.
BAD_TEXT = r"(?i)\b(disgusting|idiot|loser|moron|pathetic|scum|worthless)\b"


def domain(source: str = "source") -> Column:
    """Sources carry no domain, so they are grouped into four by a hash of their name."""
    return F.concat(F.lit("web"), F.pmod(F.crc32(F.col(source).cast("string")), F.lit(4)))


def n_tokens(text: str = "text") -> Column:
    """Words of a text plus one for its end."""
    return (F.coalesce(F.regexp_count(F.col(text), F.lit(f"[^{SPACE}]+")), F.lit(0)) + 1).cast("long")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document: see ``quality``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return quality.judge(saved(quality.measure(docs).drop("text"), "quality")).drop("lang", "source")


def proportional_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards with the corpus's mixture of sources: see ``sharding``."""
    body = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32")
    )
    placed = sharding.interleave(saved(docs, "shard-keys"), 16, key=["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def weighted_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many tokens as the corpus has, drawn to the target weights: see ``mixing``.

    Returns ``doc_id``, ``domain``, ``lang``, ``source``, ``n_tokens`` and ``epoch``.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", domain().alias("domain"), "lang", "source", n_tokens().alias("n_tokens"), F.xxhash64("text").alias("text_hash")
    )
    levels = {c: F.col(c) for c in ("domain", "lang", "source")}
    docs = saved(docs, "mixture-keys")
    return mixing.mix(docs, levels, MIXTURE, F.col("n_tokens"), key=["doc_id", "text_hash"]).drop("text_hash")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: see ``ngram_join``."""
    return ngram_join.near_duplicates(read_table(spark, data_dir, "documents")).drop("mark")


def unrepeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """A digest of every text without passages that occur earlier: see ``passages``."""
    kept = passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def unrepeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A digest of every text without byte strings that occur twice: see ``byte_strings``."""
    kept = byte_strings.remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """A digest of every text without lines of common templates: see ``line_templates``."""
    kept = line_templates.remove_template_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as tokens in sequences of 2048: see ``packing``.

    ``tokenizer`` is the path of a byte-level BPE file, by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.pieces(read_table(spark, data_dir, "documents"), path))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document, with a tenth held out: see ``language_model``."""
    return language_model.score_texts(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all: see ``vector_search``.

    Components are scaled by 256 and rounded down, so scores are exact.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    finite = lambda x: ~F.isnan(x) & (F.abs(x) < float("inf"))
    scaled = F.transform("embedding", lambda x: F.when(finite(x), F.floor(x.cast("double") * 256).cast("double")))
    return vector_search.top_k(vectors.select("vec_id", scaled.alias("embedding")), F.col("vec_id") % 50 == 0)


def filled_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents in fill-in-the-middle form, and of the texts restored from it: see ``infilling``."""
    cut = infilling.fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return cut.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        digest(F.col("infilled")).alias("output_sha256"),
        digest(infilling.restored("infilled", "form")).alias("restored_sha256"),
    )


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 16-byte code of every vector with its error, the error of its label, and a digest of the codebooks: see ``vector_codes``."""
    coded, books = vector_codes.compress(read_table(spark, data_dir, "embeddings"))
    key = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit("")).alias("_label")
    coded = saved(coded.select("vec_id", key, "codes", "error"), "vector-codes")
    labels = coded.groupBy("_label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return join_small(coded, labels, ["_label"], "inner", max_rows=100_000).select(
        "vec_id",
        F.array_join(F.transform("codes", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), "").alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page, by its url: see ``url_filter``.

    Pages carry no labels, so bad ones are told by the words of their host and text.
    """
    pages = read_table(spark, data_dir, "pages")
    host, _ = url_filter.host_and_path(F.col("url"))
    bad = host.rlike(BAD_HOST) | F.coalesce(F.col("html").rlike(BAD_TEXT), F.lit(False))
    judged = url_filter.judge_urls(pages.select("page_id", "url", bad.alias("bad")), url_filter.rule_table(spark, URL_RULES), F.col("bad"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad_chance")
