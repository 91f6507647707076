"""Tests for quality rule metrics and the false rejection guarantee of calibrated cutoffs."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from duewatch.llm.quality_rules import (
    Rule,
    binomial_cdf,
    calibrate_cutoffs,
    judge_by_rules,
)
from tests.builders import make_df
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, table, split_words

DOCUMENTS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int"


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    base_failed = len(words) < 50 or 2 * len(repeated) > len(words)
    word_chars = len("".join(words))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        word_chars,
        n_symbols,
        n_dup_lines,
        len(repeated),
        base_failed,
        not base_failed,
    )


def test_computes_metrics_and_applies_base_rule_without_labels(spark):
    rng = random.Random(0)
    passage = random_text(rng, 15)
    texts = [*EDGE_CASE_TEXTS, "a a a", "a a a a", "a b\n \na b\n \na b \n<#>"]
    texts += [random_text(rng, 49), random_text(rng, 50)]
    texts += [f"{passage} {passage} {random_text(rng, n)}" for n in (29, 30)] + [
        random_text(rng, 150_000, "abc")
    ]
    texts += [
        "".join(rng.choices("ab|é😀 \n\t", k=rng.randint(0, 400))) for _ in range(60)
    ]
    rows = [(i or None, text, None) for i, text in enumerate(texts)]
    rows += rows[-2:]
    result_df = judge_by_rules(table(spark, rows, DOCUMENTS), table(spark, [], LABELS))
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"
    expected = [(doc_id, *reference_quality_metrics(text)) for doc_id, text, _ in rows]
    assert Counter(result_df.select(*columns.split()).collect()) == Counter(expected)


def test_applies_only_certified_cutoffs_per_stratum(spark):
    rng = random.Random(1)

    def make_text(separator):
        return random_text(rng, 60).replace(" ", separator)

    # Symbols indicate low quality in prose but are normal in code. The last stratum has too few labels.
    cases = [(None, " ", 1)] * 300 + [(None, "# ", 0)] * 20
    cases += [("code", "# ", 1)] * 300 + [("code", "### ", 0)] * 20
    cases += [("few", " ", 1)] * 30 + [("few", "### ", 0)] * 20
    docs_df = table(
        spark,
        [(i, make_text(sep), lang) for i, (lang, sep, _) in enumerate(cases)],
        DOCUMENTS,
    )
    labels = [
        (i, None if i % 10 == 0 else is_good) for i, (*_, is_good) in enumerate(cases)
    ]
    result_df = judge_by_rules(
        docs_df, table(spark, [*labels, *labels, (None, 1)], LABELS)
    )
    actual = [
        row[1:]
        for row in sorted(result_df.select("doc_id", "kept", "rejected_by").collect())
    ]
    assert actual == [
        (True, []) if is_good or lang == "few" else (False, ["symbols"])
        for lang, _, is_good in cases
    ]


def test_false_rejection_rate_stays_below_limit_in_every_stratum(spark):
    # Good documents have two uniform metrics, so the true false rejection rate of any cutoffs is
    # known. Bad ones cluster at the upper end, favoring cutoffs far stricter than the limit allows.
    metrics_df = spark.range(120_000, numPartitions=8).selectExpr(
        "id AS doc_id",
        "id % 40 AS stratum",
        "false AS base_failed",
        "int(id % 3 > 0) AS quality",
        "1 - rand(1) * if(id % 3 > 0, 1, 0.2) AS x",
        "1 - rand(100) * if(id % 3 > 0, 1, 0.2) AS y",
    )
    rules = [Rule(name, name, 0.8, 1) for name in "xy"]
    cutoffs_df = calibrate_cutoffs(
        metrics_df.drop("quality"), metrics_df, rules, 0.1, 0.95
    )
    pass_rates = cutoffs_df.groupBy("stratum").agg(F.product("cutoff")).collect()
    assert len(pass_rates) == 40 and all(
        0.02 < 1 - rate < 0.1 for _, rate in pass_rates
    )


def test_cutoffs_match_exhaustive_search(spark):
    rng = random.Random(2)
    rules = [Rule("x", "x", 0.5, 1), Rule("y", "y", 0.3, 1)]

    def sample_metric(rule, is_good):
        # Every value is a candidate cutoff, which tests that a value equal to the cutoff passes.
        return rule.candidates()[int(rng.triangular(0, 32, 0 if is_good else 32))]

    cases = (
        [("a", 1)] * 900
        + [("b", 1)] * 250
        + [("c", 1)] * 15
        + [(x, 0) for x in "abc"] * 80
    )
    rows = [
        (i, *case, *(sample_metric(x, case[1]) for x in rules))
        for i, case in enumerate(cases)
    ]
    expected, risk = {}, Fraction(1, 10)
    for stratum, (col_index, rule) in product("abc", enumerate(rules, start=3)):
        good, bad = (
            [row[col_index] for row in rows if row[1:3] == (stratum, x)] for x in (1, 0)
        )
        n, certified = len(good), []
        pmf = (math.comb(n, k) * risk**k * (1 - risk) ** (n - k) for k in range(n + 1))
        max_blocks = sum(cdf <= Fraction(1, 20) / 3 for cdf in accumulate(pmf))
        for cutoff in rule.candidates():
            false_rejects, true_rejects = (
                sum(value > cutoff for value in values) for values in (good, bad)
            )
            if (
                true_rejects > false_rejects
                and len(rules) * (false_rejects + 1) <= max_blocks
            ):
                certified.append((true_rejects - false_rejects, cutoff))
        if certified:
            expected[stratum, rule.name] = max(certified)[1]

    labelled_df = make_df(
        spark, rows, "doc_id long, stratum string, quality int, x double, y double"
    )
    metrics_df = labelled_df.drop("quality").withColumn("base_failed", lit(False))
    actual = calibrate_cutoffs(metrics_df, labelled_df, rules, 0.1, 0.95).collect()
    assert {row[:2]: row.cutoff for row in actual} == expected and len(expected) == 4


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (3, 2), (0, 10), (3, 200), (40, 1000), (60, 1000)]
    df = make_df(spark, [*cases, (25_000, 500_000)], "k long, n long")
    *actual, cdf_at_median = [
        p for (p,) in df.select(binomial_cdf(df.k, df.n, 0.05)).collect()
    ]
    p = Fraction(1, 20)
    for (k, n), cdf in zip(cases, actual):
        exact = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        assert cdf == pytest.approx(float(exact), rel=1e-9)
    assert cdf_at_median == pytest.approx(0.5017, abs=0.0002)


def test_empty_input_returns_no_rows(spark):
    assert judge_by_rules(
        table(spark, [], DOCUMENTS), table(spark, [], LABELS)
    ).isEmpty()
