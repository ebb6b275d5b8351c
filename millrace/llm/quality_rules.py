"""Heuristic quality rules, defined as thresholds and compiled into a single projection."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import let, named
from millrace.llm.text_statistics import text_statistics


@dataclass(frozen=True)
class Threshold:
    """The inclusive range of acceptable values for one of the ``text_statistics``.

    Ratios are unreliable for very short texts, so texts with fewer than ``min_words`` are exempt.
    """

    statistic: str
    low: float = float("-inf")
    high: float = float("inf")
    min_words: int = 0

    def broken(self, statistics: Column) -> Column:
        """Return a boolean column that is true where the ``statistics`` struct violates the rule."""
        applies = statistics["n_words"] >= self.min_words
        return applies & ~statistics[self.statistic].between(self.low, self.high)


# For prose in the languages of ``STOP_WORDS``; modelled on the filters of Rae et al. (2021).
PROSE_THRESHOLDS = (
    Threshold("n_words", low=10),
    Threshold("mean_word_length", low=2.5, high=12),
    Threshold("symbol_ratio", high=0.1),
    Threshold("capital_ratio", high=0.4),
    Threshold("digit_ratio", high=0.4),
    Threshold("stop_word_ratio", low=0.03, min_words=50),
    Threshold("repeat_word_ratio", high=0.2),
    Threshold("dup_line_ratio", high=0.4),
    Threshold("bullet_line_ratio", high=0.9),
    Threshold("ellipsis_line_ratio", high=0.3, min_words=50),
)


def check_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    *,
    text: str = "text",
    report: Sequence[str] = (),
) -> DataFrame:
    """Add a ``quality`` struct column, replacing any existing column of that name.

    Its fields are ``kept``, ``broken_rules`` (the out-of-range statistics, in ``thresholds``
    order) and ``statistics`` (those used by the rules, plus those listed in ``report``).

    Each row is evaluated independently on its full text, with no shuffle or Python UDF, so ids and
    duplicate rows do not affect the result. Null text is treated as empty.
    """

    def evaluate_rules(statistics: Column) -> Column:
        checks = (
            F.when(rule.broken(statistics), rule.statistic) for rule in thresholds
        )
        violations = F.array_compact(F.array(*checks).cast("array<string>"))
        return F.struct(
            (F.size(violations) == 0).alias("kept"),
            violations.alias("broken_rules"),
            statistics.alias("statistics"),
        )

    stat_names = ["n_words", *report, *(rule.statistic for rule in thresholds)]
    return docs.withColumn(
        "quality", let(text_statistics(named(text), stat_names), evaluate_rules)
    )
