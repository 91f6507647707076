"""Mean, median, standard deviation and trend of a company's prior payment delays.

All statistics except the median are derived from four integer sums. These are exact regardless of
summation order, so training and scoring get bit-identical values despite aggregating differently.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame

from duewatch.operators.history import HORIZONS, WINDOWS
from duewatch.schemas import LEDGER_KEY

# Delay aggregates for one horizon. `aged` is an age-weighted sum: the latest delay has weight 1,
# the previous one has weight 2, and so on.
_SUMS = ("n", "sum", "squares", "aged")
SUMMARIES = (*_SUMS, "median")

_STATISTICS = {
    "mean": "if({n} > 0, {sum} / {n}, 0D)",
    "median": "coalesce({median}, 0D)",
    "std": (
        "if({n} > 1, sqrt(greatest(double({n}) * {squares} - double({sum}) * {sum}, 0D)"
        " / ({n} * ({n} - 1))), 0D)"
    ),
    # Least-squares slope over positions 0 to n - 1.
    "slope": (
        "if({n} > 1, 6 * (double({n} + 1) * {sum} - 2 * {aged})"
        " / (double({n}) * ({n} * {n} - 1)), 0D)"
    ),
}

DELAY_STATISTICS = [
    f"delay_{name}_{horizon}" for name, horizon in product(_STATISTICS, HORIZONS)
]
DELAY_FEATURES = [*DELAY_STATISTICS, "tenure_days"]

# Spark evaluates unbounded window frames incrementally but recomputes sliding frames for every
# row, so each horizon's aggregates are derived as differences of these running sums.
_RUNNING_SUMS = {
    "count": "count(delay)",
    "total": "sum(delay)",
    "squared": "sum(bigint(delay) * delay)",
    "placed": "sum(bigint(delay) * _position)",
}

_COMPANY_WINDOW = "PARTITION BY company_id ORDER BY _day"
_MAX_WINDOW_DAYS = max(WINDOWS)

# Exceeds the number of possible delays, so a histogram with this many bins never merges values.
_DISTINCT_DELAYS = 10_000_000


def with_tenure(ledger: DataFrame) -> DataFrame:
    """Add ``tenure_days``, the calendar days since the company's first due date."""
    return _with_row_numbers(ledger).drop("_day", "_position")


def with_delay_features(ledger: DataFrame) -> DataFrame:
    """Add tenure and the delay statistics of previously due invoices to each ledger row.

    This includes invoices that were still unpaid when the current one was issued. See
    ``compute_leak_free_statistics`` for the point-in-time variant.
    """
    window_exprs = [
        f"collect_list(delay) {_window_within(_MAX_WINDOW_DAYS)} AS _recent",
        f"percentile(delay, 0.5D) {_window_beyond(0)} AS _median_all",
        *[sql for days in (0, *WINDOWS) for sql in _running_sums(days)],
    ]
    summary_exprs = []
    for horizon, days in HORIZONS.items():
        n, total, sum_squares, weighted_sum = (
            f"(_{name}_0 - _{name}_{days})" if days else f"_{name}_0"
            for name in _RUNNING_SUMS
        )
        sum_exprs = (n, total, sum_squares, f"_position * {total} - {weighted_sum}")
        summary_exprs += [
            f"{sql} AS _{name}_{horizon}" for name, sql in zip(_SUMS, sum_exprs)
        ]
        if days:
            summary_exprs.append(
                f"sort_array({_array_tail('_recent', f'int({n})')}) AS _sorted_{horizon}"
            )
    return (
        _with_row_numbers(ledger)
        .selectExpr("*", *window_exprs)
        .selectExpr("*", *summary_exprs)
        .selectExpr("*", *[_median(f"{days}d") for days in WINDOWS])
        .selectExpr(*ledger.columns, *statistics_from_summaries(), "tenure_days")
    )


def summary_aggregates(day_offset_col: str, row_offset_col: str) -> list[str]:
    """Build group-by SQL aggregates for the delay summaries of one target invoice per company.

    The offset columns hold the number of days and invoices by which each row precedes the target.
    """
    sum_exprs = ("count(delay)", "sum(delay)", "sum(bigint(delay) * delay)")
    agg_exprs = (
        *sum_exprs,
        f"sum(bigint(delay) * {row_offset_col})",
        "percentile(delay, 0.5D)",
    )
    return [
        f"{sql} FILTER (WHERE {day_offset_col} {f'BETWEEN 1 AND {days}' if days else '> 0'})"
        f" AS _{name}_{horizon}"
        for (name, sql), (horizon, days) in product(
            zip(SUMMARIES, agg_exprs), HORIZONS.items()
        )
    ]


def statistics_from_summaries() -> list[str]:
    """Build SQL expressions that derive the twenty delay statistics from the summary columns."""
    return [
        sql.format(**{summary: f"_{summary}_{horizon}" for summary in SUMMARIES})
        + f" AS delay_{name}_{horizon}"
        for (name, sql), horizon in product(_STATISTICS.items(), HORIZONS)
    ]


def compute_leak_free_statistics(ledger: DataFrame) -> DataFrame:
    """Compute point-in-time statistics from earlier invoices paid before each row's issue date.

    That set depends on both due date and payment date order, so no window frame can express it.
    Instead, each row filters the invoices in the longest lookback window. Older invoices are
    aggregated into running sums and a histogram. Of those, only the ones still unpaid when a much
    later invoice was issued are collected, so each row can subtract payments not yet observed.
    """
    min_later_issue_date = (
        "min(issue_date) OVER (PARTITION BY company_id ORDER BY unix_date(due_date) DESC"
        f" RANGE BETWEEN UNBOUNDED PRECEDING AND {_MAX_WINDOW_DAYS + 1} PRECEDING)"
    )
    late_payment_struct = (
        "struct(paid_date, delay, _position AS position, _through AS through)"
    )
    history_df = (
        _with_row_numbers(
            ledger.selectExpr("*", f"paid_date >= {min_later_issue_date} AS _straggles")
        )
        .selectExpr("*", f"sum(delay) OVER ({_COMPANY_WINDOW}) AS _through")
        .selectExpr(
            *LEDGER_KEY,
            "issue_date",
            "_position",
            f"collect_list(delay) {_window_within(_MAX_WINDOW_DAYS)} AS _recent",
            f"collect_list(paid_date) {_window_within(_MAX_WINDOW_DAYS)} AS _recent_paid",
            *[
                f"int(count(delay) {_window_within(days)}) AS _due_{days}"
                for days in WINDOWS
            ],
            f"collect_list(if(_straggles, {late_payment_struct}, NULL)) {_window_beyond(_MAX_WINDOW_DAYS)} AS _stragglers",
            f"histogram_numeric(delay, {_DISTINCT_DELAYS}) {_window_beyond(_MAX_WINDOW_DAYS)} AS _old_counts",
            *_running_sums(_MAX_WINDOW_DAYS),
        )
    )
    filtered_df = history_df.selectExpr(
        "*",
        "filter(_stragglers, h -> h.paid_date >= issue_date) AS _hidden",
        *[
            f"{_paid_before_issue('_recent', f'_due_{days}')} AS _known_{days}"
            for days in WINDOWS
        ],
    )

    zero_sums = _sums_struct("0L", "0L", "0L", "0L")
    histogram_exprs = (
        "coalesce(_old_counts, array())",
        "transform(_hidden, h -> struct(h.delay AS x, -1D AS y))",
        f"transform(_known_{_MAX_WINDOW_DAYS}, d -> struct(d AS x, 1D AS y))",
    )
    aggregated_df = filtered_df.selectExpr(
        *LEDGER_KEY,
        "_position",
        f"{_extend_sums(_old_sums_excluding_unobserved(), f'_known_{_MAX_WINDOW_DAYS}')} AS _sums_all",
        f"sort_array(concat({', '.join(histogram_exprs)})) AS _counts_all",
        *[
            f"{_extend_sums(zero_sums, f'_known_{days}')} AS _sums_{days}d"
            for days in WINDOWS
        ],
        *[f"sort_array(_known_{days}) AS _sorted_{days}d" for days in WINDOWS],
    )
    sum_exprs = [
        f"_sums_{horizon}.{name} AS _{name}_{horizon}"
        for name, horizon in product(_SUMS, HORIZONS)
    ]
    median_exprs = [_median(f"{days}d") for days in WINDOWS]
    median_exprs.append(
        f"{_median_of_counts('_counts_all', '_sums_all.n')} AS _median_all"
    )
    return aggregated_df.selectExpr("*", *sum_exprs, *median_exprs).selectExpr(
        *LEDGER_KEY,
        "_n_all AS n_known",
        "_position - 1 - _n_all AS n_hidden",
        *statistics_from_summaries(),
    )


def _old_sums_excluding_unobserved() -> str:
    """Build SQL for the sums of observed delays older than the longest lookback window.

    Excluding an unobserved delay decrements the position of every later delay.
    """

    def subtract_unobserved(sum_name: str, term: str) -> str:
        unobserved_sum = (
            f"aggregate(transform(_hidden, (h, k) -> {term}), 0L, (s, x) -> s + x)"
        )
        return f"(_{sum_name}_{_MAX_WINDOW_DAYS} - {unobserved_sum})"

    n = f"(_count_{_MAX_WINDOW_DAYS} - size(_hidden))"
    total = subtract_unobserved("total", "h.delay")
    weighted_sum = subtract_unobserved(
        "placed",
        f"bigint(h.delay) * (h.position - k) + _total_{_MAX_WINDOW_DAYS} - h.through",
    )
    sum_squares = subtract_unobserved("squared", "bigint(h.delay) * h.delay")
    return _sums_struct(n, total, sum_squares, f"({n} + 1) * {total} - {weighted_sum}")


def _median_of_counts(histogram: str, n: str) -> str:
    """Build SQL for the median of ``n`` values from sorted (value ``x``, count ``y``) pairs."""
    low, high = (
        f"if(s.seen + c.y > ({n} - {offset}) DIV 2, c.x, NULL)" for offset in (1, 0)
    )
    return (
        f"aggregate({histogram}, struct(0D AS seen, int(NULL) AS low, int(NULL) AS high), (s, c) ->"
        f" struct(s.seen + c.y AS seen, nvl(s.low, {low}) AS low, nvl(s.high, {high}) AS high),"
        " s -> (s.low + s.high) / 2)"
    )


def _with_row_numbers(ledger: DataFrame) -> DataFrame:
    return ledger.selectExpr("*", "unix_date(due_date) AS _day").selectExpr(
        "*",
        f"row_number() OVER ({_COMPANY_WINDOW}) AS _position",
        f"_day - min(_day) OVER ({_COMPANY_WINDOW}) AS tenure_days",
    )


def _window_within(days: int) -> str:
    """Build an OVER clause for the company's invoices due 1 to ``days`` days earlier."""
    return f"OVER ({_COMPANY_WINDOW} RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING)"


def _window_beyond(days: int) -> str:
    """Build an OVER clause for the company's invoices due more than ``days`` days earlier."""
    return f"OVER ({_COMPANY_WINDOW} RANGE BETWEEN UNBOUNDED PRECEDING AND {days + 1} PRECEDING)"


def _running_sums(days: int) -> list[str]:
    return [
        f"coalesce({sql} {_window_beyond(days)}, 0) AS _{name}_{days}"
        for name, sql in _RUNNING_SUMS.items()
    ]


def _array_tail(array_col: str, count: str) -> str:
    return f"slice({array_col}, size({array_col}) - {count} + 1, {count})"


def _median(horizon: str) -> str:
    sorted_col = f"_sorted_{horizon}"
    low, high = (
        f"get({sorted_col}, int((size({sorted_col}) - {offset}) / 2))"
        for offset in (1, 0)
    )
    return f"({low} + {high}) / 2 AS _median_{horizon}"


def _paid_before_issue(delays_col: str, count: str) -> str:
    """Build SQL that filters the last ``count`` delays to those paid before the row's issue date."""
    paid_date = f"{delays_col}_paid[size({delays_col}) - {count} + i]"
    return (
        f"filter({_array_tail(delays_col, count)}, (d, i) -> {paid_date} < issue_date)"
    )


def _sums_struct(*exprs: str) -> str:
    return (
        f"struct({', '.join(f'{expr} AS {name}' for name, expr in zip(_SUMS, exprs))})"
    )


def _extend_sums(initial_sums: str, delays_col: str) -> str:
    """Build SQL that accumulates later delays, in order, into the ``initial_sums`` struct."""
    merge_expr = _sums_struct(
        "s.n + 1", "s.sum + d", "s.squares + bigint(d) * d", "s.aged + s.sum + d"
    )
    return f"aggregate({delays_col}, {initial_sums}, (s, d) -> {merge_expr})"
