"""Text statistics, the threshold rules and the learned classifier."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm.quality_classifier import quality_score, train_quality_model
from millrace.llm.quality_rules import Threshold, check_quality
from millrace.llm.rule_ensemble import fit_rule_ensemble
from millrace.llm.text_statistics import text_statistics
from tests.llm.texts import with_conflicting_columns, split_words
from tests.support import assert_rows_equal, column

LABELS_SCHEMA = "doc_id long, quality int"


def generate_sentences(seed: int, length: int = 60) -> str:
    """Made-up prose in which every third word is a stop word."""
    dice = random.Random(seed)
    nouns = ("".join(dice.choices("aeioulmnrst", k=6)) for _ in range(length))
    return " ".join(
        noun if at % 3 else dice.choice(["the", "of", "and"])
        for at, noun in enumerate(nouns)
    )


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[at : at + 5]) for at in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {
        at + step
        for at, window in enumerate(windows)
        if seen[window] > 1
        for step in range(5)
    }
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_equal_a_plain_version(documents):
    dice = random.Random(0)
    parts = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "A\t",
        "#",
        "😀 ",
        "\xa0",
        "\r\n",
        "\n\n",
        "\x0b",
        "\x1c",
        "\x85",
    ]
    texts = [
        "".join(dice.choices(parts[: 4 + at % 10], k=at % 60)) for at in range(600)
    ]
    texts += [
        None,
        "a " * 5,
        "a " * 6,
        f"{generate_sentences(0, 40_000)} {generate_sentences(0, 20_000)}",
        " " * 200_000,
    ]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    counted = documents(*enumerate(texts)).select(
        "doc_id", text_statistics(F.col("text"), names)
    )
    assert_rows_equal(counted, enumerate(map(plain_counts, texts)))


def test_each_rule_names_what_it_rejects(documents):
    good = generate_sentences(1)
    lines = [generate_sentences(seed, 9) for seed in range(8)]
    cases = [
        (good, []),
        (generate_sentences(1, 10), []),
        (generate_sentences(1, 9), ["n_words"]),
        (None, ["n_words", "mean_word_length"]),
        ("", ["n_words", "mean_word_length"]),
        (good.replace(" ", " #", 6), []),
        (good.replace(" ", " #", 7), ["symbol_ratio"]),
        (good.upper(), ["capital_ratio", "stop_word_ratio"]),
        (f"{good} {good}", ["repeat_word_ratio"]),
        ("\nmenu\nhome\n".join(lines), ["dup_line_ratio"]),
        ("\n".join(f"- {line}" for line in lines), ["bullet_line_ratio"]),
        ("...\n".join(lines), ["ellipsis_line_ratio"]),
    ]
    checked = check_quality(
        with_conflicting_columns(
            documents(*((None, text) for text, _ in cases)), "quality"
        )
    )
    verdicts = checked.select("text", "quality.broken_rules", "quality.kept")
    assert_rows_equal(verdicts, [(text, broken, not broken) for text, broken in cases])


def test_the_table_of_thresholds_is_the_callers(documents):
    assert column(check_quality(documents((1, "x")), []), "quality.kept") == [True]
    assert check_quality(documents()).count() == 0
    with pytest.raises(ValueError, match="charm"):
        check_quality(documents(), [Threshold("charm", low=1)])


def test_few_rules_recover_a_conjunction_and_compile_to_the_same_scores(frame):
    dice = np.random.default_rng(0)
    table = dice.random((6_000, 4))
    truth = (table[:, 0] > 0.5) & (table[:, 1] <= 0.6)
    noisy = (truth ^ (dice.random(len(truth)) < 0.03)).astype(float)
    model = fit_rule_ensemble(
        dict(zip("abcd", table[:5_000].T)), noisy[:5_000], penalty=5e-3
    )
    assert 0 < len(model.weights) < 10 and max(map(len, model.weights)) > 1

    unseen = dict(zip("abcd", table[5_000:].T))
    odds = model.intercept + sum(
        weight * np.all([condition.holds(unseen) for condition in rule], axis=0)
        for rule, weight in model.weights.items()
    )
    rows = frame("a double, b double, c double, d double", *table[5_000:].tolist())
    scores = np.array(column(rows, model.probability(F.struct("*"))))
    assert scores == pytest.approx(1 / (1 + np.exp(-odds)))
    assert np.mean((scores > 0.5) == truth[5_000:]) > 0.98
    assert scores[truth[5_000:]].mean() == pytest.approx(0.97, abs=0.05)


def test_the_classifier_learns_from_a_bounded_sample_despite_odd_rows(frame, documents):
    texts = [
        generate_sentences(seed).upper() if seed % 4 == 0 else generate_sentences(seed)
        for seed in range(300)
    ]
    docs = documents(
        *enumerate(texts), (1, texts[1]), (None, "x"), (300, None), (301, "y " * 50_000)
    )
    marks = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)]
    labels = frame(
        LABELS_SCHEMA, *marks, (0, 1), (None, 1), (2, None), (3, 7), (999, 0), (300, 0)
    )
    model = train_quality_model(
        with_conflicting_columns(docs, "label", "features"), labels, max_rows=120
    )
    unseen = documents(
        (1, generate_sentences(900)),
        (2, generate_sentences(901).upper()),
        (3, None),
        (4, ""),
    )
    good, bad, null, empty = column(unseen, quality_score(F.col("text"), model))
    assert good > 0.9 and bad < 0.1 and 0 <= null == empty <= 1


def test_without_labels_every_text_scores_a_half(frame, documents):
    model = train_quality_model(documents(), frame(LABELS_SCHEMA))
    assert column(documents((1, "a")), quality_score(F.col("text"), model)) == [0.5]
