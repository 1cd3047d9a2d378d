"""Quality rules for documents: a table of thresholds compiled into Spark projections.

Every measure is a built-in expression over the whole text, so documents are judged where
they are read, without a shuffle or a user function.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcast.llm.texts import UPPER, WORD, table

WINDOW = 8
SYMBOLS = "#*$%&|<>"
#: Frequent function words by language.
STOP_WORDS = {
    "en": "the of and to in is that for with a was on be at by it as are from or",
    "de": "der die das und in zu den mit von ist nicht ein eine auf sich des",
    "fr": "le la les de des et en un une que pour dans est qui sur par pas",
    "es": "el los las y que en un una por con para del se es no",
}
#: What may stand around a word without being part of it.
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‹›„“”‚‘’…–—·"


class Rule(NamedTuple):
    """A document passes where ``measure`` lies within the bounds; None leaves a side open."""

    name: str
    measure: str
    at_least: float | None
    at_most: float | None


#: Ratios are per word, except those of lines (per line with a word) and of capitals (per
#: character of words).
RULES = (
    Rule("too_few_words", "n_words", 20, None),
    Rule("repeated_passages", "repeat_ratio", None, 0.3),
    Rule("repeated_lines", "dup_line_ratio", None, 0.5),
    Rule("word_length", "mean_word_length", 2.5, 12),
    Rule("symbols", "symbol_ratio", None, 0.15),
    Rule("capitals", "capital_ratio", None, 0.4),
    Rule("stop_words", "stop_word_ratio", 0.05, None),
)


def _repeated_words(out: DataFrame) -> DataFrame:
    """Add n_repeat_words: how many words lie in a window of eight that occurs twice or more.

    Windows are compared by hash. Only a text with an equal pair sorts them; neighbours in
    that order tell which windows repeat, and the gaps between their starts how many words
    they cover, so the work grows as n log n with the text.
    """
    word = F.transform("_words", lambda w: F.xxhash64(w))
    out = out.withColumn("_hashes", word)
    windows = F.when(F.col("n_words") >= WINDOW, F.transform(
        F.slice("_hashes", F.lit(1), F.greatest(F.col("n_words") - WINDOW + 1, F.lit(0)).cast("int")),
        lambda x, i: F.xxhash64(x, *[F.get("_hashes", i + k) for k in range(1, WINDOW)])))
    out = out.withColumn("_windows", windows)
    ordered = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(
        F.transform("_windows", lambda x, i: F.struct(x.alias("h"), i.alias("i")))))
    out = out.withColumn("_ordered", ordered)
    same = lambda x, k: F.get("_ordered", k)["h"] == x["h"]
    starts = F.sort_array(F.transform(
        F.filter("_ordered", lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))
    out = out.withColumn("_starts", starts)
    covered = F.transform("_starts", lambda s, k: F.least(
        F.coalesce(F.get("_starts", k + 1) - s, F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)
    # Spark moves a filter on a measure below the steps above and writes each of them out again
    # wherever it is used, which grows beyond measure. A value that depends on the partition
    # keeps filters above it.
    here = F.spark_partition_id() >= 0
    return out.withColumn("n_repeat_words", F.when(here, F.coalesce(total, F.lit(0)).cast("long")))


def _stop_word(word: Column) -> Column:
    return F.btrim(F.lower(word), F.lit(MARKS)).isin(sorted({w for words in STOP_WORDS.values() for w in words.split()}))


def measured(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """``docs`` with the columns that rules refer to; columns of those names are replaced.

    A null text counts as one without words. Ratios of a text without words are 0. Where
    ``docs`` has a column ``language`` and it names one without stop words here, such as
    ``it`` or ``pt-BR``, stop_word_ratio is null, which breaks no rule.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumn("_words", F.regexp_extract_all(t, F.lit(WORD), F.lit(0)))
    out = out.withColumn("_lines", F.filter(F.split(t, "\n", -1), lambda x: x.rlike(WORD)))
    without = lambda chars: F.length(t) - F.length(F.translate(t, chars, ""))
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.regexp_replace(t, r"[\x20\x09-\x0D]+", "")).cast("long"),
        "n_symbols": without(SYMBOLS).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_capitals": without(UPPER),
        "_stops": F.size(F.filter("_words", _stop_word)),
    })
    out = _repeated_words(out)
    named = F.lower(F.trim(F.col(language).cast("string"))) if language in docs.columns else F.lit("")
    covered = F.coalesce(F.regexp_extract(named, "^[a-z]*", 0), F.lit("")).isin("", *STOP_WORDS)
    per = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), b), F.lit(0.0))
    out = out.withColumns({
        "repeat_ratio": per("n_repeat_words", F.col("n_words")),
        "dup_line_ratio": per("n_dup_lines", F.size("_lines")),
        "mean_word_length": per("word_chars", F.col("n_words")),
        "symbol_ratio": per("n_symbols", F.col("n_words")),
        "capital_ratio": per("_capitals", F.col("word_chars")),
        "stop_word_ratio": F.when(covered, per("_stops", F.col("n_words"))),
    })
    return out.drop(*[c for c in out.columns if c.startswith("_") and c not in docs.columns])


def failed_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """The names of the rules that a measured document breaks, as an array."""
    def broken(r: Rule) -> Column:
        low = F.lit(False) if r.at_least is None else F.col(r.measure) < r.at_least
        high = F.lit(False) if r.at_most is None else F.col(r.measure) > r.at_most
        return F.when(low | high, F.lit(r.name))

    return F.array_compact(F.array(*[broken(r) for r in rules]))


def judged(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` measured, with failed (names of broken rules) and kept (none is broken)."""
    out = measured(docs, text).withColumn("failed", failed_rules(rules))
    return out.withColumn("kept", F.size("failed") == 0)


def passing(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that break no rule, with their own columns only."""
    own = F.struct(*[F.col(c) for c in docs.columns]).alias("doc")
    used = [F.col(c) for c in ("text", "lang") if c in docs.columns]
    return judged(docs.select(own, *used), rules=rules).where("kept").select("doc.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the quality rules and report its measures.

    base_failed marks texts under 20 words or with over 30 % of their words in repeated
    passages; those are never kept.
    """
    out = judged(table(spark, folder, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return out.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"), "failed")
