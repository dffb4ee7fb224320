"""Rule-based quality filter: text statistics and a table of thresholds, in one projection."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_search.llm.columns import let, words

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = ("the", "of", "and", "to", "in", "is", "that", "for", "with", "on", "be", "this",
              "le", "la", "les", "de", "des", "et", "un", "une", "que", "qui", "en", "du",
              "der", "die", "das", "und", "ein", "eine", "zu", "von", "mit", "den", "ist",
              "el", "los", "las", "y", "del", "por", "con", "una", "se")


#: Letters that none of these languages uses; texts with more than a few are in another one.
OTHER_LETTERS = r"[\p{L}&&[^A-Za-zÀ-ÿŒœŸẞªº]]"


class Rule(NamedTuple):
    """A document passes if ``low <= part / whole <= high``, both counts of ``statistics``.

    With ``listed``, the lower limit holds only for texts whose letters fit the languages of ``STOP_WORDS``.
    """

    name: str
    part: str
    whole: str
    low: float
    high: float
    listed: bool = False


RULES = (
    Rule("mean_word_length", "word_chars", "n_words", 2, 20),
    Rule("symbols_per_word", "n_symbols", "n_words", 0, 0.1),
    Rule("exclamations_per_word", "n_exclamations", "n_words", 0, 0.3),
    Rule("stop_word_share", "n_stop_words", "n_words", 0.03, 0.5, listed=True),
    Rule("repeated_line_share", "n_dup_lines", "n_lines", 0, 0.5),
)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_exclamations", "n_stop_words", "n_repeat_words", "n_lines",
          "n_dup_lines")


def _repeated_words(w: Column) -> Column:
    """How many words lie in a three-word window that the text holds more than once.

    Sorting the window hashes brings repeats together, so the cost is
    n log n in the length of the text.
    """
    windows = F.transform(w, lambda x, i: F.struct(
        F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))
    ordered = F.sort_array(F.slice(windows, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))))
    repeats = let(ordered, lambda s: F.filter(s, lambda x, j: F.coalesce(
        F.get(s, j + 1)["h"] == x["h"], F.lit(False)) | F.when(j > 0, F.get(s, j - 1)["h"] == x["h"]).otherwise(False)))
    starts = F.sort_array(F.transform(repeats, lambda x: x["i"]))
    return let(starts, lambda p: F.aggregate(
        F.transform(p, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - x, F.lit(3)))),
        F.lit(0), lambda total, n: total + n))


def statistics(text: Column) -> Column:
    """The counts that the rules use, as a struct of integers.  A null text has no words and no lines."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    by_word = lambda w: [
        F.size(w).alias("n_words"),
        F.char_length(F.array_join(w, "")).alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words"),
        F.size(F.filter(w, lambda x: F.lower(x).isin(*STOP_WORDS))).alias("n_stop_words")]
    by_line = lambda x: [
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")]
    count = lambda pattern: F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))
    return let(F.struct(words(text).alias("words"), lines.alias("lines")), lambda x: F.struct(
        *by_word(x["words"]), *by_line(x["lines"]),
        count(r"[#*$%&|<>]").alias("n_symbols"), count("!").alias("n_exclamations"),
        count(OTHER_LETTERS).alias("n_other_letters")))


def verdict(text: Column, rules: tuple[Rule, ...] = RULES, min_words: int = 50,
            max_repeat_percent: int = 50) -> Column:
    """Counts, base_failed, failed_rules and kept of one text, as a struct.

    A text fails the base test with fewer than ``min_words`` words or with more
    than ``max_repeat_percent`` percent of its words in repeated three-word
    windows.  It is kept if it passes the base test and every rule.  A text that
    is null, empty or blank has no words and fails.
    """
    def decide(s: Column) -> Column:
        unlisted = 50 * s["n_other_letters"].cast("long") > s["word_chars"]
        low = lambda r: F.when(unlisted, F.lit(0.0)).otherwise(F.lit(float(r.low))) if r.listed else F.lit(r.low)
        failed = F.filter(F.array(*[
            F.when((s[r.whole] > 0) & ~(s[r.part] / F.greatest(s[r.whole], F.lit(1))).between(low(r), r.high),
                   F.lit(r.name)) for r in rules]).cast("array<string>"), lambda x: x.isNotNull())
        base_failed = (s["n_words"] < min_words) | (100 * s["n_repeat_words"].cast("long") > max_repeat_percent * s["n_words"].cast("long"))
        return F.struct(*[s[c].cast("long").alias(c) for c in COUNTS], base_failed.alias("base_failed"),
                        failed.alias("failed_rules"), (~base_failed & (F.size(failed) == 0)).alias("kept"))

    return let(statistics(text), decide)


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and the fields of ``verdict`` for each document, one row per input row."""
    return docs.select("doc_id", verdict(F.col("text"), rules).alias("judged")).select("doc_id", "judged.*")


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass, with all their columns."""
    return docs.where(verdict(F.col("text"), rules)["kept"])
