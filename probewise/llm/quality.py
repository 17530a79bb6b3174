"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a column expression over the whole text, and every rule is a
range that one measure has to lie in. ``judge`` compiles both into projections
of a single stage: no shuffle and no user function.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probewise.llm.text import SPACES, let, words

SYMBOLS = "[#*$%&|<>]"
WINDOW = 8  # a power of two

# Frequent function words, and the languages they belong to.
LANGUAGES = ("en", "fr", "de", "es")
STOP_WORDS = (
    "the of and to in a is that it for was on are as with be by this from or "
    "de la le et les des un une que qui pour dans du au par sur est pas avec en "
    "der die das und ist ein eine von zu mit auf für den dem nicht sich "
    "el los las y es por con para no se del al lo como más"
).split()


@dataclass(frozen=True)
class Rule:
    """``measure`` has to lie between ``least`` and ``most``, both included."""

    measure: str
    least: float | None = None
    most: float | None = None


# What every text has to meet before its style is looked at.
BASE_RULES = (
    Rule("n_words", least=20),
    Rule("repeat_percent", most=30),
)
STYLE_RULES = (
    Rule("word_length", least=2, most=12),
    Rule("symbols_per_word", most=0.1),
    Rule("shouts_per_word", most=0.3),
    Rule("stutters_per_word", most=0.2),
    Rule("stop_words_per_word", least=0.02),
    Rule("repeated_lines_per_line", most=0.5),
)


def judge(
    docs: DataFrame, text: str = "text", lang: str = "lang", base: Sequence[Rule] = BASE_RULES, style: Sequence[Rule] = STYLE_RULES
) -> DataFrame:
    """``row`` (the input columns as a struct), every measure, ``base_failed`` and ``kept``.

    One row out per row in. A null text counts as empty; an empty text has
    measures of zero and fails the base rules. ``kept`` is false where a base
    rule or a style rule fails. Stop words are asked of texts whose ``lang`` is one of
    ``LANGUAGES``; of others, and without such a column, they are not, and the measure
    is null. Input columns stay inside ``row``, so their
    names cannot clash with those of the measures.
    """
    source = F.coalesce(F.col(text), F.lit(""))
    # The arrays are columns of their own: each measure below reads them, none computes them again.
    cut = docs.select(F.struct("*").alias("row"), source.alias("text"), words(source).alias("words"), _lines(source).alias("lines"))
    w = F.col("words")
    known = F.col(f"row.{lang}").isin(*LANGUAGES) if lang in docs.columns else F.lit(False)
    counted = cut.select(
        "row",
        known.alias("known"),
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(w).alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        F.regexp_count("text", F.lit("!!(?![^ \t-\r])")).alias("n_shouts"),
        F.size(F.filter(w, lambda x, i: (i > 0) & (x == F.get(w, i - 1)))).alias("n_stutters"),
        F.size(F.filter(w, lambda x: x.isin(*STOP_WORDS, *(s.capitalize() for s in STOP_WORDS)))).alias("n_stop_words"),
    )
    ratios = {
        "repeat_percent": _ratio(100 * F.col("n_repeat_words"), "n_words"),
        "word_length": _ratio(F.col("word_chars"), "n_words"),
        "symbols_per_word": _ratio(F.col("n_symbols"), "n_words"),
        "shouts_per_word": _ratio(F.col("n_shouts"), "n_words"),
        "stutters_per_word": _ratio(F.col("n_stutters"), "n_words"),
        "stop_words_per_word": F.when(F.col("known"), _ratio(F.col("n_stop_words"), "n_words")),
        "repeated_lines_per_line": _ratio(F.col("n_dup_lines"), "n_lines"),
    }
    measured = counted.select("*", *(c.alias(name) for name, c in ratios.items()))
    return measured.withColumn("base_failed", ~_meets(base)).withColumn("kept", ~F.col("base_failed") & _meets(style))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows that every rule accepts, with their own columns.

    The counts published under ``quality_rules`` also keep the optimizer from moving
    the filter below the measures, where each rule would compute its words again.
    """
    judged = judge(docs, text).observe("quality_rules", F.count(F.lit(1)).alias("judged"), F.count_if("kept").alias("kept"))
    return judged.filter("kept").select("row.*")


def _meets(rules: Sequence[Rule]) -> Column:
    tests = [F.col(r.measure) >= r.least for r in rules if r.least is not None]
    tests += [F.col(r.measure) <= r.most for r in rules if r.most is not None]
    # A measure that does not apply is null and breaks no rule.
    return reduce(Column.__and__, (F.coalesce(t, F.lit(True)) for t in tests), F.lit(True))


def _ratio(part: Column, whole: str) -> Column:
    return F.when(F.col(whole) > 0, part / F.col(whole)).otherwise(F.lit(0.0))


def _lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")


def repeated_window_words(w: Column) -> Column:
    """Words covered by windows of ``WINDOW`` words that occur more than once in ``w``.

    Windows are compared by a 64-bit hash. Only where two are equal are they
    sorted: equal windows then stand side by side. Their starts, back in text
    order, each cover the words since the start before, ``WINDOW`` at most.
    """

    def repeated_starts(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(by_hash, lambda s: F.filter(s, lambda x, i: _equal(s, i - 1, x) | _equal(s, i + 1, x)))
        return F.sort_array(F.transform(repeated, lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda x, i: F.least(F.lit(WINDOW), x - F.coalesce(F.get(starts, i - 1), F.lit(-WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(hashes: Column) -> Column:
        unlike = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(unlike, 0).otherwise(let(repeated_starts(hashes), covered))

    return F.when(F.size(w) > WINDOW, let(_window_hashes(w), count)).otherwise(F.lit(0)).cast("long")


def _window_hashes(w: Column) -> Column:
    """A hash for each ``WINDOW`` consecutive words, from those of half as many words."""

    def joined(half: Column, width: int) -> Column:
        pairs = F.transform(F.slice(half, 1, F.size(half) - width), lambda h, i: F.xxhash64(h, F.get(half, i + width)))
        return pairs if 2 * width == WINDOW else let(pairs, lambda p: joined(p, 2 * width))

    return let(F.transform(w, lambda x: F.xxhash64(x)), lambda h: joined(h, 1))


def _equal(placed: Column, at: Column, x: Column) -> Column:
    return F.coalesce(F.get(placed, at)["h"] == x["h"], F.lit(False))
