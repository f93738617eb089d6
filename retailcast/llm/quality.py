"""Quality rules with cut-offs that adapt to each language and source.

Every text gets a few measures (word length, symbols, repeated lines, repeated
three-word windows, length). Instead of one fixed cut-off per measure, each
(language, source) group has its own: the measure's quartiles come from KLL
quantile sketches, which Spark builds in every task and merges, so a source
holding a third of all rows costs one small sketch per task. Sources with few
documents use the merged sketch of their language. A document is rejected when
a measure lies far outside its group's quartiles, or when it fails the two base
rules (too short, or mostly repetition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcast.llm.tables import SPACE, saved
from retailcast.operators.joins import join_small

#: Fewest words of a kept document.
MIN_WORDS = 50
#: Share of words in repeated three-word windows above which a document is rejected.
MAX_REPEATED = 0.5
#: A cut-off lies this many interquartile ranges outside the quartiles.
FENCE = 6.0
#: Groups with fewer documents take the cut-offs of their language.
MIN_GROUP = 200
#: Measures judged per group: name -> smallest distance allowed between quartile and cut-off.
RATES = {"word_length": 3.0, "symbol_rate": 0.05, "exclaim_rate": 0.2, "dup_line_rate": 0.1, "repeat_rate": 0.5}
#: Up to so many different repeated windows are looked up one by one; beyond it the windows are sorted.
SEARCHED = 100
#: Largest cut-off table that is broadcast; beyond it the join shuffles.
BROADCAST_ROWS = 100_000

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\x0b\x0c\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_exclaims", "n_dup_lines", "n_repeat_words")
VERDICTS = ("base_failed", "kept")


def _without(text: Column, chars: str) -> Column:
    for c in chars:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _windows(words: Column) -> Column:
    """A 64-bit hash of every three-word window, by position."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.transform(
        F.array(hashes),
        lambda h: F.slice(
            F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))), 1, F.greatest(F.size(h) - 2, F.lit(0))
        ),
    )[0]


def _covered(windows: Column) -> Column:
    """Number of words in windows that occur twice or more.

    The hashes are sorted alone first, which puts equal ones side by side.
    Only windows with such a hash are then sorted, so that each one's place
    in the text covers ``min(3, gap to the next)`` words.
    """

    def repeated(s: Column) -> Column:
        return F.array_distinct(F.filter(s, lambda x, k: F.get(s, k + 1).eqNullSafe(x)))

    def by_search(d: Column) -> Column:
        marked = F.transform(windows, lambda g, i: F.when(F.array_contains(d, g), i))
        return F.array_compact(marked)

    def by_sort(s: Column) -> Column:
        def shared(x: Column, k: Column) -> Column:
            before = (k > 0) & F.get(s, F.greatest(k - 1, F.lit(0)))["g"].eqNullSafe(x["g"])
            return before | F.get(s, k + 1)["g"].eqNullSafe(x["g"])

        return F.sort_array(F.transform(F.filter(s, shared), lambda x: x["i"]))

    def places(d: Column) -> Column:
        pairs = F.array_sort(F.transform(windows, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        return F.when(F.size(d) <= SEARCHED, by_search(d)).otherwise(F.transform(F.array(pairs), by_sort)[0])

    def span(p: Column) -> Column:
        gaps = F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, x: total + x)

    # transform over a one-element array names an intermediate array, so it is computed once
    twice = F.transform(F.array(F.sort_array(windows)), repeated)
    return F.transform(F.transform(twice, places), span)[0]


def _repeated_words(words: Column) -> Column:
    """``_covered`` for texts that repeat a window at all; most do not."""
    return F.transform(
        F.array(_windows(words)), lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0).cast("long")).otherwise(_covered(g))
    )[0]


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the counts of every whole text: ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that
    equal an earlier line), ``n_exclaims`` and ``n_repeat_words``. Columns with these names are
    replaced. A null text counts as empty; repeated rows are measured like all others.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    inner = F.btrim(body, F.lit(WHITE))
    words = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, f"[{SPACE}]+"))
    lines = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(WHITE)) != "")
    counts = F.transform(
        F.array(words), lambda w: F.struct(F.size(w).cast("long").alias("words"), _repeated_words(w).alias("repeated"))
    )[0]
    return docs.withColumn("_counts", counts).select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in MEASURES],
        F.col("_counts.words").alias("n_words"),
        F.length(_without(body, WHITE)).cast("long").alias("word_chars"),
        (F.length(body) - F.length(_without(body, SYMBOLS))).cast("long").alias("n_symbols"),
        (F.length(body) - F.length(_without(body, "!"))).cast("long").alias("n_exclaims"),
        F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long").alias("n_dup_lines"),
        F.col("_counts.repeated").alias("n_repeat_words"),
    )


def _rates() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "word_length": F.col("word_chars") / words,
        "symbol_rate": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
        "exclaim_rate": F.col("n_exclaims") / words,
        "dup_line_rate": F.col("n_dup_lines") / words,
        "repeat_rate": F.col("n_repeat_words") / words,
    }


def thresholds(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per (language, source) with ``low_*`` and ``high_*`` cut-offs.

    Only documents that pass the base rules shape the cut-offs, so junk
    cannot widen them. A null language or source is a group like any other.
    """
    rates = _rates()
    per_source = (
        measured.where(~base_failed())
        .groupBy(F.col(lang).alias("_lang"), F.col(source).alias("_source"))
        .agg(F.count(F.lit(1)).alias("_n"), *[F.kll_sketch_agg_double(c.cast("double")).alias(k) for k, c in rates.items()])
    )
    per_lang = per_source.groupBy(F.col("_lang").alias("_of")).agg(*[F.kll_merge_agg_double(k).alias(f"_all_{k}") for k in rates])
    both = per_source.join(per_lang, F.col("_lang").eqNullSafe(F.col("_of")))
    cuts = []
    for k, least in RATES.items():
        sketch = F.when(F.col("_n") < MIN_GROUP, F.col(f"_all_{k}")).otherwise(F.col(k))
        q1, q3 = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        room = F.greatest(F.lit(FENCE) * (q3 - q1), F.lit(least))
        cuts += [(q1 - room).alias(f"low_{k}"), (q3 + room).alias(f"high_{k}")]
    return both.select("_lang", "_source", *cuts)


def base_failed() -> Column:
    """True for texts that are too short or mostly repetition."""
    percent = round(100 * MAX_REPEATED)
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > percent * F.col("n_words"))


def judge(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to measured documents.

    ``measured`` is read several times (sketches, then verdicts), so pass a saved
    table. Columns with the added names are replaced. A group without any document that passes the base rules has no
    cut-offs; all its documents fail the base rules anyway.
    """
    cuts = thresholds(measured, lang, source)
    keyed = measured.withColumns(
        {"_kl": F.coalesce(F.concat(F.lit("="), F.col(lang)), F.lit("")), "_ks": F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))}
    )
    cuts = cuts.select(
        F.coalesce(F.concat(F.lit("="), F.col("_lang")), F.lit("")).alias("_kl"),
        F.coalesce(F.concat(F.lit("="), F.col("_source")), F.lit("")).alias("_ks"),
        *[c for c in cuts.columns if c.startswith(("low_", "high_"))],
    )
    cuts = saved(cuts, "quality-cutoffs")
    rates = _rates()
    inside = F.lit(True)
    for k in RATES:
        inside = inside & F.coalesce(rates[k].between(F.col(f"low_{k}"), F.col(f"high_{k}")), F.lit(False))
    joined = join_small(keyed, cuts, ["_kl", "_ks"], "left", BROADCAST_ROWS)
    return joined.select(
        *[F.col(f"`{c}`") for c in measured.columns if c not in VERDICTS], base_failed().alias("base_failed"), (~base_failed() & inside).alias("kept")
    )
