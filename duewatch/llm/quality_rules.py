"""Quality rules whose cutoffs provably reject few good documents, in built-in functions only.

Documents with labels serve as a holdout: nothing but the cutoffs is taken from them. In each
stratum, a candidate cutoff is *certified* by an exact binomial test on the good documents that it
would reject, with a Bonferroni correction for the number of strata ("learn then test",
Angelopoulos et al., 2021). The certified cutoff with the fewest labelled errors is used.

The rules are tested jointly. If each of r rules rejects at most e of n good documents, together
they cut off at most r * (e + 1) of Tukey's (1947) statistically equivalent blocks. The chance that
these hold more than a share a of all good documents is P(Binomial(n, a) < r * (e + 1)). That covers
all certified cutoffs of a stratum at once, so choosing among them afterwards is free.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    exp,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log1p,
    map_from_entries,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from duewatch.llm.texts import WORD
from duewatch.operators.joins import lookup_join
from duewatch.sources.scratch import scratch_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOLS = "[#*$%&|<>]+"
_WINDOW_WORDS = 3
_CANDIDATES_PER_RULE = 32
_TERM_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Rule:
    """Rejects a document whose ``measure``, SQL over ``text_measures``, exceeds a cutoff.

    The cutoff is sought between ``strictest`` and ``loosest``, both above 0.
    """

    name: str
    measure: str
    strictest: float
    loosest: float

    def candidates(self) -> list[float]:
        """The cutoffs to test, in equal ratios."""
        ratio = (self.loosest / self.strictest) ** (1 / (_CANDIDATES_PER_RULE - 1))
        return [
            round(self.strictest * ratio**step, 6)
            for step in range(_CANDIDATES_PER_RULE)
        ]


RULES = (
    Rule("symbols", "try_divide(n_symbols, word_chars)", 0.01, 0.5),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.1, 0.9),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.1, 0.9),
    Rule("word_length", "try_divide(word_chars, n_words)", 8, 40),
)


def compute_text_metrics(docs: DataFrame, stratum: Column) -> DataFrame:
    """Per row: ``doc_id``, ``stratum``, counts over the whole text, and ``base_failed``.

    ``word_chars`` counts the code points in words. ``n_lines`` counts the lines with a word, and
    ``n_dup_lines`` those equal to an earlier one. ``n_repeat_words`` counts the words inside three
    consecutive words that occur twice or more. A null text is empty.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        stratum.alias("stratum"),
        coalesce(text.cast("string"), lit("")).alias("text"),
    )
    parts = texts.withColumns(
        {
            "words": regexp_extract_all(text, lit(WORD), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD)),
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": _count_matching_chars(text, _SYMBOLS),
        "n_capitals": _count_matching_chars(text, r"\p{Lu}+"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    measures = parts.select(
        "doc_id",
        "stratum",
        *[count.cast("long").alias(name) for name, count in counts.items()],
    )
    repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return measures.withColumn("base_failed", (col("n_words") < MIN_WORDS) | repetitive)


def calibrate_cutoffs(
    measures: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Per ``stratum`` and ``rule``: the ``cutoff`` to use, its counts and its ``p_value``.

    With probability ``confidence``, in every stratum at once, the rules together reject at most
    ``max_false_rejection`` of the good documents that pass the base rule. A rule gets no row where
    no certified cutoff removes more bad documents than good ones; of tied cutoffs the loosest wins.
    Null values of ``quality`` in ``labels`` are ignored, and a document with any label 1 is good.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError(
            "the rate of false rejection and the confidence must lie in (0, 1)"
        )
    good = col("good")
    rejects = col("measure") > col("cutoff")
    verdicts = (
        labels.groupBy("doc_id")
        .agg(bool_or(col("quality") == 1).alias("good"))
        .dropna()
    )
    holdout = measures.where(~col("base_failed")).join(verdicts, "doc_id").distinct()
    n_strata = max(holdout.select("stratum").distinct().count(), 1)
    trials = [
        struct(
            lit(rule.name).alias("rule"),
            expr(rule.measure).cast("double").alias("measure"),
            lit(rule.candidates()).cast("array<double>").alias("candidates"),
        )
        for rule in rules
    ]
    tested = (
        holdout.select("stratum", "good", inline(array(*trials)))
        .withColumn("cutoff", explode("candidates"))
        .groupBy("stratum", "rule", "cutoff")
        .agg(
            count_if(good).alias("n_good"),
            count_if(good & rejects).alias("good_rejected"),
            count_if(~good & rejects).alias("bad_rejected"),
        )
        .withColumn("gain", col("bad_rejected") - col("good_rejected"))
        .where(col("gain") > 0)
    )
    blocks = len(rules) * (col("good_rejected") + 1)
    p_value = binomial_cdf(blocks - 1, col("n_good"), max_false_rejection)
    facts = ["cutoff", "n_good", "good_rejected", "bad_rejected", "p_value"]
    return (
        tested.withColumn("p_value", p_value)
        .where(col("p_value") <= (1 - confidence) / n_strata)
        .groupBy("stratum", "rule")
        .agg(F.max(struct("gain", *facts)).alias("best"))
        .select("stratum", "rule", *[f"best.{name}" for name in facts])
    )


def judge_by_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Per row: ``text_measures``, the rules that it is ``rejected_by``, and whether it is ``kept``.

    A null or empty text fails the base rule, and one of any length is measured whole. A measure
    equal to its cutoff passes. Rows whose ``stratum`` column is null form a stratum. Where labels
    are too few to certify a cutoff, only the base rule applies. Repeated rows each get a result,
    and count once in the holdout. Other columns are ignored; no rows give no rows.
    """
    measures = scratch_table(compute_text_metrics(docs, col(stratum)))
    cutoffs = calibrate_cutoffs(
        measures, labels, rules, max_false_rejection, confidence
    )
    # Inside a struct, a null stratum matches itself.
    key = struct("stratum").alias("key")
    by_rule = map_from_entries(collect_list(struct("rule", "cutoff")))
    in_order = array(*[by_rule[rule.name] for rule in rules])
    by_stratum = cutoffs.groupBy(key).agg(in_order.alias("cutoffs"))
    broken = [
        when(expr(rule.measure) > col("cutoffs")[place], rule.name)
        for place, rule in enumerate(rules)
    ]
    return (
        lookup_join(measures.select("*", key), by_stratum, ["key"], "left")
        .select(*measures.columns, array_compact(array(*broken)).alias("rejected_by"))
        .withColumn("kept", ~col("base_failed") & (size("rejected_by") == 0))
    )


def binomial_cdf(k: Column, n: Column, chance: float) -> Column:
    """P(Binomial(n, chance) <= k), summed term by term in logarithms so that nothing underflows."""
    k = least(k, n)

    def add_term(state: Column, i: Column) -> Column:
        term = state["term"] + log((n - i + 1) / i) + math.log(chance / (1 - chance))
        total = greatest(term, state["total"]) + log1p(
            exp(-F.abs(term - state["total"]))
        )
        return when(i == 0, state).otherwise(
            struct(term.alias("term"), total.alias("total"))
        )

    def add_terms(state: Column, first: Column) -> Column:
        last = least(first + _TERM_BATCH_SIZE - 1, k)
        return aggregate(sequence(first, last), state, add_term)

    none = n * math.log1p(-chance)
    start = struct(none.alias("term"), none.alias("total"))
    firsts = sequence(lit(0), k, lit(_TERM_BATCH_SIZE))
    return least(exp(aggregate(firsts, start, add_terms)["total"]), lit(1.0))


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return length(array_join(regexp_extract_all(text, lit(pattern), 0), ""))


def _count_repeated_words(words: Column) -> Column:
    """Count inside the row, with no shuffle of words.

    Sorting numbers that hold a window's hash above its position leaves only a few suspects, and
    sorting those by their words then settles them exactly.
    """

    def window(start: Column) -> list[Column]:
        return [words[start + skip] for skip in range(_WINDOW_WORDS)]

    def spelled_out(key: Column) -> Column:
        start = (key % 2**31).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    def hashed(start: Column) -> Column:
        return shiftleft(shiftrightunsigned(xxhash64(*window(start)), 32), 31) + start

    keys = transform(sequence(lit(0), size(words) - _WINDOW_WORDS), hashed)
    suspects = transform(
        _find_duplicates_by_key(keys, lambda key: shiftright(key, 31)), spelled_out
    )
    starts = _find_duplicates_by_key(suspects, lambda suspect: suspect["words"])[
        "start"
    ]
    covered = transform(
        starts, lambda start: sequence(start, start + _WINDOW_WORDS - 1)
    )
    count = size(array_distinct(flatten(covered)))
    return when(size(words) > _WINDOW_WORDS, count).otherwise(0)


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose ``key``, by which they also sort, is that of another item."""

    def next_to_equal(ordered: Column) -> Column:
        def has_equal(item: Column, place: Column) -> Column:
            return key(item).isin(
                key(get(ordered, place - 1)), key(get(ordered, place + 1))
            )

        return F.filter(ordered, has_equal)

    # As a lambda's argument, the array is sorted once rather than for each of its items.
    return transform(array(sort_array(items)), next_to_equal)[0]
