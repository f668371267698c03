"""Quality rules over whole texts: a table of thresholds, compiled into one projection of built-in functions.

A rule compares a count of a text, or one count with another, with a least and a most value.  All comparisons are
between whole numbers, so a text exactly at a limit passes.

A null text counts as an empty one.  Repeated rows are judged alike, each on its own.  Columns of the input are kept
as they are; only one that is named like the added column is replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import WORD_PATTERN

_SPACES = r"[\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"

#: Frequent short words of English, French, German and Spanish, in lower case.
STOP_WORDS = (
    "a an and are as at be by for from in is it not of on or that the this to was with "
    "au dans de des du en est et la le les par pour que qui un une "
    "das der die ein eine für ist mit und von zu "
    "como con del el las los no para por se una y").split()


@dataclass(frozen=True)
class Rule:
    """A text breaks the rule if 100 * part is below least * whole or above most * whole.

    part and whole name counts of text_counts.  Without a whole, least and most bound the part itself.
    """

    name: str
    part: str
    whole: str | None = None
    least: int | None = None
    most: int | None = None


#: Too short to judge, or mostly repetition.
BASE_RULES = (
    Rule("few words", "n_words", least=50),
    Rule("repeated words", "n_repeat_words", "n_words", most=50),
)

#: Limits in percent: mean word length of 3 to 10 letters, and so on.
TEXT_RULES = (
    Rule("word length", "word_chars", "n_words", least=300, most=1000),
    Rule("symbols", "n_symbols", "n_words", most=10),
    Rule("exclamations", "n_exclamations", "n_words", most=50),
    Rule("stop words", "n_stop_words", "n_words", least=5),
    Rule("words without letters", "n_letterless_words", "n_words", most=20),
    Rule("repeated lines", "n_dup_lines", "n_lines", most=40),
    Rule("bullet lines", "n_bullet_lines", "n_lines", most=90),
    Rule("cut-off lines", "n_cut_lines", "n_lines", most=30),
)


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often use refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _matches(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def repeated_words(words: Column, span: int = 3) -> Column:
    """How many words lie in a run of span words that the array holds twice or more, its first occurrence included.

    Runs are compared by a 64-bit hash.  Where some are equal, they are sorted, so that equal ones meet.
    """
    run = lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, span)])
    runs = F.slice(F.transform(words, run), F.lit(1), F.greatest(F.size(words) - (span - 1), F.lit(0)))

    def starts(ordered: Column) -> Column:
        twice = lambda x, i: (x["run"] == F.get(ordered, i - 1)["run"]) | (x["run"] == F.get(ordered, i + 1)["run"])
        return F.sort_array(F.transform(F.filter(ordered, twice), lambda x: x["at"]))

    def covered(at: Column) -> Column:
        """Words from each start to the next one, but no more than a run has."""
        new = F.transform(at, lambda x, i: F.least(F.lit(span), F.get(at, i + 1) - x))
        return F.aggregate(new, F.lit(0), lambda total, x: total + x)

    def count(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda x, i: F.struct(x.alias("run"), i.alias("at"))))
        return (F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0)
                .otherwise(_given(ordered, lambda rows: _given(starts(rows), covered))))

    return _given(runs, count)


def text_counts(text: Column) -> Column:
    """A struct of the counts that rules refer to, all long.

    Words are runs of characters other than ASCII white space.  Lines are parts between line feeds that hold a word.
    Stop words count in lower case or with a capital first letter, but not with punctuation attached.
    """
    stops = sorted({form for word in STOP_WORDS for form in (word, word.capitalize())})

    def counts(text: Column, words: Column, lines: Column) -> Column:
        found = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": _matches(text, _SYMBOLS),
            "n_exclamations": _matches(text, "!"),
            "n_stop_words": F.size(F.filter(words, lambda x: x.isin(stops))),
            "n_letterless_words": F.size(F.filter(words, lambda x: ~F.rlike(x, F.lit(r"\p{L}")))),
            "n_repeat_words": repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(F.filter(lines, lambda x: F.rlike(x, F.lit(r"^\s*[-*•‣]")))),
            "n_cut_lines": F.size(F.filter(lines, lambda x: F.rlike(x, F.lit(r"(\.\.\.|…)\s*$")))),
        }
        return F.struct(*[count.cast("long").alias(name) for name, count in found.items()])

    def with_parts(text: Column) -> Column:
        inner = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
        words = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, _SPACES))
        lines = F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(WORD_PATTERN)))
        return _given(words, lambda w: _given(lines, lambda rows: counts(text, w, rows)))

    return _given(F.coalesce(text, F.lit("")), with_parts)


def broken_rules(counts: Column, rules: Sequence[Rule]) -> Column:
    """Names of the rules that a text with these counts breaks, in the rules' order."""
    def broken(rule: Rule) -> Column:
        part = counts[rule.part] * (100 if rule.whole else 1)
        whole = counts[rule.whole] if rule.whole else F.lit(1)
        below = part < whole * rule.least if rule.least is not None else F.lit(False)
        return below | (part > whole * rule.most) if rule.most is not None else below

    names = F.array(*[F.when(broken(rule), F.lit(rule.name)) for rule in rules])
    return F.filter(names, lambda x: x.isNotNull())


def with_counts(docs: DataFrame, column: str = "text", to: str = "counts") -> DataFrame:
    """docs with the counts of a text column."""
    return docs.withColumn(to, text_counts(F.col(column)))
