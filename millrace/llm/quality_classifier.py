"""A learned quality score: a sparse rule ensemble over text statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.execution import CheckpointScope
from millrace.functions.columns import let, named
from millrace.llm.corpus import select_texts
from millrace.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from millrace.llm.text_statistics import text_statistics

FEATURES = (
    "n_words",
    "mean_word_length",
    "mean_line_words",
    "distinct_word_ratio",
    "stop_word_ratio",
    "symbol_ratio",
    "punctuation_ratio",
    "capital_ratio",
    "digit_ratio",
    "dup_line_ratio",
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_rows: int = 20_000,
) -> RuleEnsemble:
    """Learn what good texts are like from ``labels``: ``key`` and ``label`` (1 good, 0 bad).

    The model reads nothing but statistics of the text. It is fitted on at most ``max_rows``
    labelled documents, chosen by a hash of their ids, and only their statistics leave the cluster.

    Labels other than 0 and 1, null ids and ids without a document are ignored. A document with
    several labels takes the lowest, and repeated rows count once. Other columns are ignored.
    Without any usable label, as for an empty table, the model scores every text 0.5.
    """
    corpus = select_texts(docs, key, text)
    order = [F.xxhash64("doc_id"), "doc_id"]
    given = labels.select(
        named(key).alias("doc_id"), named(label).cast("double").alias("label")
    )
    usable = (
        given.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    with CheckpointScope(docs.sparkSession) as scratch:
        chosen = scratch.keep(
            usable.join(corpus, "doc_id", "semi").orderBy(*order).limit(max_rows)
        )
        statistics = text_statistics(F.col("text"), FEATURES).alias("features")
        described = corpus.join(chosen.for_join(), "doc_id").select(
            "doc_id", "label", statistics
        )
        bounded = described.distinct().orderBy(*order, "features").limit(max_rows)
        sample = bounded.toArrow().flatten()
    features = {name: sample[f"features.{name}"].to_numpy() for name in FEATURES}
    return fit_rule_ensemble(features, sample["label"].to_numpy())


def quality_score(text: Column, model: RuleEnsemble) -> Column:
    """The chance, from 0 to 1, that the whole text is good. A null text is scored as an empty one.

    It is one expression of built-in functions, over just the statistics that the rules read.
    """
    return let(
        text_statistics(text, model.features() or ["n_words"]), model.probability
    )
