"""Point-in-time features of a company's payment history: counts, amounts and transactions.

An invoice's outcome is known once it has matured. Joining every invoice to all earlier ones would
be quadratic, so each company's invoices are exploded into an event timeline instead. The total over
a horizon is then the difference of two running sums: matured invoices minus those that aged out.

The feature families have many columns, so their expressions are built as SQL strings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    concat,
    expr,
    posexplode,
    sequence,
    trunc,
    unix_date,
    when,
)

from duewatch.functions.outcomes import PAID_OUTCOMES
from duewatch.operators.tasks import estimate_task_count
from duewatch.schemas import LEDGER

# Look-back windows in calendar days. Ratios compare the shortest with each of the others.
WINDOWS = (30, 60, 90, 120)
HORIZONS: dict[str, int | None] = {
    **{f"{days}d": days for days in WINDOWS},
    "all": None,
}

# Each invoice emits a timeline event on these dates; higher event indexes are the as-of dates.
_EVENT_DATE_COLUMNS = ("maturity_date", "due_date")


@dataclass(frozen=True)
class Measure:
    """A quantity that is summed per paid outcome and horizon."""

    prefix: str
    value: str
    sql_type: str
    ages_from: str

    def total(self, outcome: str, horizon: str) -> str:
        """Return the column name of the total for ``outcome`` and ``horizon``."""
        return f"{self.prefix}_{outcome}_{horizon}"

    @property
    def totals(self) -> list[str]:
        """The names of the features that are summed from invoices."""
        names = [self.total(*pair) for pair in product(PAID_OUTCOMES, HORIZONS)]
        return ["n_invoices", *names] if self == COUNTS else names

    @property
    def derived(self) -> dict[str, str]:
        """The SQL expressions for features derived from the totals, keyed by feature name."""
        return {**(self._shares() if self == COUNTS else {}), **self._ratios()}

    @property
    def features(self) -> list[str]:
        """The names of all features in this family."""
        return [*self.totals, *self.derived]

    def _shares(self) -> dict[str, str]:
        return {
            f"share_{outcome}_{horizon}": _safe_divide(
                self.total(outcome, horizon),
                " + ".join(self.total(other, horizon) for other in PAID_OUTCOMES),
            )
            for outcome, horizon in product(PAID_OUTCOMES, HORIZONS)
        }

    def _ratios(self) -> dict[str, str]:
        short_days, *longer_windows = WINDOWS
        return {
            f"{self.prefix}_ratio_{outcome}_{short_days}_{long_days}": _safe_divide(
                self.total(outcome, f"{short_days}d"),
                self.total(outcome, f"{long_days}d"),
            )
            for outcome, long_days in product(PAID_OUTCOMES, longer_windows)
        }


# Counts age out of a look-back window by due date, sums by maturity date.
COUNTS = Measure("n", "1", "bigint", ages_from="due_date")
AMOUNTS = Measure("amount", "amount", "double", ages_from="maturity_date")
TRANSACTIONS = Measure("txn", "txn_count", "bigint", ages_from="maturity_date")
MEASURES = (COUNTS, AMOUNTS, TRANSACTIONS)


def with_history(
    ledger: DataFrame,
    measures: Sequence[Measure] = MEASURES,
    size_hint: int | None = None,
) -> DataFrame:
    """Add the features of ``measures`` to every ledger row, as of its issue date.

    ``size_hint`` is an estimated row count for sizing partitions. If omitted, the ledger is counted.
    """
    return with_history_in_place(repartition_by_company(ledger, size_hint), measures)


def repartition_by_company(
    ledger: DataFrame, size_hint: int | None = None
) -> DataFrame:
    """Repartition the ledger by company, sizing partitions to allow for the feature columns."""
    n_tasks = estimate_task_count(
        ledger.sparkSession, ledger.count() if size_hint is None else size_hint
    )
    return (
        ledger.repartition(n_tasks, "company_id")
        if n_tasks
        else ledger.repartition("company_id")
    )


def with_history_in_place(
    ledger: DataFrame, measures: Sequence[Measure], unpacked: Sequence[str] = ()
) -> DataFrame:
    """Add the ``with_history`` features to a ledger that is already partitioned by company."""
    return compute_history_as_of(ledger, array("issue_date"), measures, unpacked).drop(
        "as_of"
    )


def compute_history_as_of(
    ledger: DataFrame,
    dates: Column,
    measures: Sequence[Measure],
    unpacked: Sequence[str] = (),
) -> DataFrame:
    """Return one row of features per ledger row and ``as_of`` date in its ``dates`` array.

    Partition the ledger by company first, or each row is shuffled once for each of its events.
    Existing features in ``unpacked`` remain top-level columns, so Spark can prune unused ones.
    """
    events = ledger.select(
        "*",
        posexplode(concat(array(*_EVENT_DATE_COLUMNS), dates)).alias("_event", "as_of"),
    )
    # Pack existing features into a struct set only on as-of rows, which keeps the sort narrow.
    flat_cols = [name for name in ledger.columns if name in (*LEDGER.names, *unpacked)]
    packed_cols = ", ".join(name for name in ledger.columns if name not in flat_cols)
    struct_expr = f"if(_event >= {len(_EVENT_DATE_COLUMNS)}, struct({packed_cols}), NULL) AS _earlier"
    timeline = (
        events.selectExpr(*flat_cols, "_event", "as_of", struct_expr)
        if packed_cols
        else events
    )
    if all(measure.ages_from != "due_date" for measure in measures):
        timeline = timeline.where(
            col("_event") != _EVENT_DATE_COLUMNS.index("due_date")
        )

    running_exprs, total_exprs = [], []
    if COUNTS in measures:
        running_exprs.append(f"{_running_sum('1', 'maturity_date', 0)} AS _matured")
        total_exprs.append("coalesce(_matured, 0) AS n_invoices")
    for measure, outcome, (horizon, days) in product(
        measures, PAID_OUTCOMES, HORIZONS.items()
    ):
        name = measure.total(outcome, horizon)
        value = f"if(outcome = '{outcome}', {measure.value}, NULL)"
        total = f"coalesce(_{measure.total(outcome, 'all')}, 0)"
        if days is None:
            running_exprs.append(
                f"{_running_sum(value, 'maturity_date', 0)} AS _{name}"
            )
        else:
            running_exprs.append(
                f"{_running_sum(value, measure.ages_from, days)} AS _{name}"
            )
            total = f"{total} - coalesce(_{name}, 0)"
            if measure.ages_from == "due_date":
                # Invoices mature in due date order, so if more aged out than matured, none remain.
                total = f"greatest({total}, 0)"
        total_exprs.append(f"CAST({total} AS {measure.sql_type}) AS {name}")

    as_of_df = (
        timeline.withColumn("_day", unix_date("as_of"))
        .selectExpr("*", *running_exprs)
        .where(col("_event") >= len(_EVENT_DATE_COLUMNS))
    )
    input_cols = [
        name if name in flat_cols else f"_earlier.{name}" for name in ledger.columns
    ]
    return with_derived_features(
        as_of_df.selectExpr(*input_cols, "as_of", *total_exprs), measures
    )


def total_aggregates(as_of_col: str) -> list[str]:
    """Return SQL aggregate expressions for the history totals at one as-of date per company.

    ``as_of_col`` names the column that holds that date on all of the company's rows.
    """
    is_matured = f"maturity_date < {as_of_col}"
    agg_exprs = [f"count_if({is_matured}) AS n_invoices"]
    for measure, outcome, (horizon, days) in product(
        MEASURES, PAID_OUTCOMES, HORIZONS.items()
    ):
        condition = f"outcome = '{outcome}' AND {is_matured}"
        if days is not None:
            condition += f" AND datediff({as_of_col}, {measure.ages_from}) <= {days}"
        total = f"coalesce(sum({measure.value}) FILTER (WHERE {condition}), 0)"
        name = measure.total(outcome, horizon)
        agg_exprs.append(f"CAST({total} AS {measure.sql_type}) AS {name}")
    return agg_exprs


def with_derived_features(
    totals: DataFrame, measures: Sequence[Measure] = MEASURES
) -> DataFrame:
    """Add the outcome shares and short-to-long window ratios derived from the totals."""
    exprs = [
        f"{sql} AS {name}"
        for measure in measures
        for name, sql in measure.derived.items()
    ]
    return totals.selectExpr("*", *exprs)


def compute_monthly_counts(ledger: DataFrame, end_date: Column) -> DataFrame:
    """Snapshot each company's counts at every month start from first maturity to ``end_date``."""
    row_number = F.row_number().over(
        Window.partitionBy("company_id").orderBy("due_date")
    )
    first_month = add_months(trunc("maturity_date", "month"), 1)
    months = when(
        (col("_position") == 1) & (first_month <= end_date),
        sequence(first_month, end_date, expr("INTERVAL 1 MONTH")),
    ).otherwise(array())
    n_paid = expr(" + ".join(COUNTS.total(outcome, "all") for outcome in PAID_OUTCOMES))
    return compute_history_as_of(
        ledger.withColumn("_position", row_number), months, [COUNTS]
    ).select(
        "company_id",
        col("as_of").alias("snapshot_date"),
        (col("n_invoices") > n_paid).alias("defaulted"),
        *COUNTS.features,
    )


def _running_sum(value: str, event: str, days_ago: int) -> str:
    """Build SQL summing ``value`` over a company's invoices with ``event`` over ``days_ago`` old."""
    return (
        f"sum(if(_event = {_EVENT_DATE_COLUMNS.index(event)}, {value}, NULL)) OVER (PARTITION BY company_id"
        f" ORDER BY _day RANGE BETWEEN UNBOUNDED PRECEDING AND {days_ago + 1} PRECEDING)"
    )


def _safe_divide(numerator: str, denominator: str) -> str:
    """Build a SQL division that treats a zero denominator as one."""
    return f"{numerator} / if({denominator} = 0, 1, {denominator})"
