"""Counts and ratios that describe a text, as built-in column expressions.

Words are runs without ASCII white space. Lines end at ``\\n``, and only those with a word count.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import let
from millrace.llm.corpus import has_word, words

REPEAT_WINDOW = 5

# The most frequent function words of each language.
STOP_WORDS = {
    "de": "das dem den der des die ein für ist mit nicht sich und von zu".split(),
    "en": "a and are as be by for from have in is it of on that the this to was with".split(),
    "es": "con de del el en la las los para por que se su un y".split(),
    "fr": "au avec dans de des du en est et la le les pour que sur un une".split(),
}


class _TextParts(NamedTuple):
    text: Column
    words: Column
    lines: Column


def _char_counter(pattern: str) -> Callable[[_TextParts], Column]:
    return lambda of: F.length(of.text) - F.length(
        F.regexp_replace(of.text, pattern, "")
    )


def _line_counter(pattern: str) -> Callable[[_TextParts], Column]:
    return lambda of: F.size(F.filter(of.lines, lambda line: line.rlike(pattern)))


def _count_stop_words(of: _TextParts) -> Column:
    spellings = {word for language in STOP_WORDS.values() for word in language}
    spellings |= {word.capitalize() for word in spellings}
    return F.size(F.filter(of.words, lambda word: word.isin(sorted(spellings))))


def _count_repeated_ngram_words(of: _TextParts) -> Column:
    """How many words lie in some window that the text has twice or more."""

    def window(start: Column) -> Column:
        return F.concat_ws(
            " ", *(of.words[start + shift] for shift in range(REPEAT_WINDOW))
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, rank: Column) -> Column:
            before, after = (F.get(ordered, rank + step)["window"] for step in (-1, 1))
            return (entry["window"] == before) | (entry["window"] == after)

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        # A window adds the words up to the next one. The last has no next, which ``least`` skips.
        added = F.transform(
            starts,
            lambda start, rank: F.least(
                F.get(starts, rank + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(added, F.lit(0), lambda total, count: total + count)

    def in_repeats(windows: Column) -> Column:
        entries = F.transform(
            windows,
            lambda text, start: F.struct(text.alias("window"), start.alias("start")),
        )
        any_repeat = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            any_repeat, let(let(F.sort_array(entries), repeated_starts), covered)
        )

    last_start = F.size(of.words) - REPEAT_WINDOW
    windows = F.transform(F.sequence(F.lit(0), last_start), window)
    return F.coalesce(F.when(last_start > 0, let(windows, in_repeats)), F.lit(0))


COUNTS: dict[str, Callable[[_TextParts], Column]] = {
    "n_words": lambda of: F.size(of.words),
    "word_chars": lambda of: F.length(F.concat_ws("", of.words)),
    "n_distinct_words": lambda of: F.size(F.array_distinct(of.words)),
    "n_stop_words": _count_stop_words,
    "n_repeat_words": _count_repeated_ngram_words,
    "n_symbols": _char_counter(r"[#*$%&|<>]"),
    "n_capitals": _char_counter(r"\p{Lu}"),
    "n_digits": _char_counter("[0-9]"),
    "n_punctuation": _char_counter("[.,;:!?]"),
    "n_lines": lambda of: F.size(of.lines),
    "n_dup_lines": lambda of: F.size(of.lines) - F.size(F.array_distinct(of.lines)),
    "n_bullet_lines": _line_counter(r"^\s*+[-*•]\s"),
    "n_ellipsis_lines": _line_counter(r"(?s)^.*(\.\.\.|…)\s*+$"),
}

# Each ratio's numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "distinct_word_ratio": ("n_distinct_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "punctuation_ratio": ("n_punctuation", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "digit_ratio": ("n_digits", "word_chars"),
    "mean_line_words": ("n_words", "n_lines"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def text_statistics(text: Column, names: Iterable[str]) -> Column:
    """A struct of the named ``COUNTS`` (long) and ``RATIOS`` (double) of the whole text.

    The text is split once and each count is taken once. A null text is empty, and a ratio with
    nothing to divide by is 0.
    """
    names = list(dict.fromkeys(names))
    if unknown := set(names) - COUNTS.keys() - RATIOS.keys():
        raise ValueError(f"no such text statistics: {sorted(unknown)}")
    needed = dict.fromkeys(
        count for name in names for count in RATIOS.get(name, [name])
    )

    def count_all(split: Column) -> Column:
        parts = _TextParts(*(split[field] for field in _TextParts._fields))
        return F.struct(
            *(COUNTS[name](parts).cast("bigint").alias(name) for name in needed)
        )

    def statistic(counts: Column, name: str) -> Column:
        if name in COUNTS:
            return counts[name]
        return F.coalesce(
            F.try_divide(*(counts[count] for count in RATIOS[name])), F.lit(0.0)
        )

    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), has_word)
    split = F.struct(
        text.alias("text"), words(text).alias("words"), lines.alias("lines")
    )
    return let(
        let(split, count_all),
        lambda counts: F.struct(
            *(statistic(counts, name).alias(name) for name in names)
        ),
    )
