"""Quality rules: a table of thresholds compiled into one projection of text measures, without user functions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conveyor.llm.common import let, words

WINDOW = 8

LEAST_WORDS = 20

# Frequent function words of English, French, Spanish and German.
STOP_WORD_LANGUAGES = ("en", "fr", "es", "de")
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "on", "with", "as", "was", "are", "be", "it", "a",
    "de", "la", "le", "les", "des", "et", "que", "un", "une", "est", "dans", "pour", "du", "en",
    "el", "los", "las", "y", "por", "con", "una", "se", "al",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "auf", "für", "im", "ein",
)


@dataclass(frozen=True)
class Rule:
    """A document fails the rule `name` if its `measure` lies outside [least, most]."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("word_length", "mean_word_length", 2.0, 16.0),
    Rule("symbols", "symbols_per_word", None, 0.25),
    Rule("stop_words", "stop_word_ratio", 0.005, None),
    Rule("repeated_lines", "repeated_line_ratio", None, 0.5),
)


def repeated_window_words(codes: Column, window: int = WINDOW) -> Column:
    """Number of words inside windows of `window` words that occur at least twice in the text.

    `codes` holds one hash per word. Windows are compared by a hash of their word hashes; only a text that
    has a repeated window pays for sorting them.
    """
    windows = F.when(F.size(codes) < window, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.size(codes) - (window - 1)), lambda i: F.xxhash64(F.slice(codes, i, window))))

    def starts(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda x, i: x["code"].eqNullSafe(F.get(ordered, i - 1)["code"])
                         | x["code"].eqNullSafe(F.get(ordered, i + 1)["code"]))
        return F.array_sort(F.transform(twice, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(window), F.coalesce(p - F.get(at, i - 1), F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda code, i: F.struct(code.alias("code"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(
            let(let(ordered, starts), covered))

    return let(windows, count)


def measures(docs: DataFrame) -> DataFrame:
    """doc_id, the measures of its text and whether there are stop words for its `lang`; a null text counts as empty.

    Without a column `lang`, all texts are held against the stop words.

    Each projection names what the next one uses several times, so no word list is built twice. The measures
    leave through a generator: a filter on them is then applied to finished rows, where otherwise the optimizer
    would copy the word lists into the filter and build them once per word.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    symbols = F.char_length("text") - F.char_length(F.regexp_replace("text", r"[#*$%&|<>]", ""))
    listed = F.coalesce(F.col("lang").isin(*STOP_WORD_LANGUAGES), F.lit(False)) if "lang" in docs.columns else F.lit(True)
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), listed.alias("has_stop_words"))
            .select("doc_id", "has_stop_words", symbols.cast("long").alias("n_symbols"), lines.alias("lines"),
                    words(F.col("text")).alias("words"))
            .select("doc_id", "has_stop_words", "n_symbols", F.size("lines").alias("n_lines"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    F.size("words").cast("long").alias("n_words"),
                    F.char_length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
                    F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))).alias("n_stop_words"),
                    F.transform("words", lambda w: F.xxhash64(w)).alias("codes"))
            .select("doc_id", F.inline(F.array(F.struct(
                "has_stop_words", "n_symbols", "n_lines", "n_dup_lines", "n_words", "word_chars", "n_stop_words",
                repeated_window_words(F.col("codes")).cast("long").alias("n_repeat_words"))))))


def apply_quality_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, least_words: int = LEAST_WORDS,
                        most_repeated_percent: int = 30) -> DataFrame:
    """One row per document with its measures, the rules it fails and whether it is kept.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept and
    failed_rules. A text with fewer than `least_words` words, or with more than `most_repeated_percent` of its
    words in repeated windows, fails outright (null and empty texts too). A ratio over nothing counts as 0. Texts in
    languages without a list of stop words, by the column `lang` if there is one, aren't held against that rule.
    Repeated rows are judged one by one, and an empty table gives no rows.
    """
    m = measures(docs)
    ratio = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    ratios = {"mean_word_length": ratio("word_chars", "n_words"), "symbols_per_word": ratio("n_symbols", "n_words"),
              "stop_word_ratio": F.when(F.col("has_stop_words"), ratio("n_stop_words", "n_words")), "repeated_line_ratio": ratio("n_dup_lines", "n_lines")}

    def broken(rule: Rule) -> Column:
        value = ratios.get(rule.measure, F.col(rule.measure))
        sides = [value < rule.least] if rule.least is not None else []
        sides += [value > rule.most] if rule.most is not None else []
        return reduce(lambda a, b: a | b, sides, F.lit(False))

    base_failed = (F.col("n_words") < least_words) | (
        100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    # A measure that a text doesn't have is null and breaks no rule.
    failed = F.concat_ws(",", *(F.when(broken(rule), F.lit(rule.name)) for rule in rules))
    return m.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    base_failed.alias("base_failed"), (~base_failed & (failed == "")).alias("kept"),
                    failed.alias("failed_rules"))
