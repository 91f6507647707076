"""Vectorized totals and delay statistics over each company's invoice history.

The features need about a hundred window frames, which Spark evaluates row by row. With invoices
sorted by company and due date, each frame is a contiguous row range: its bounds are found by binary
search, and its sum is the difference of two prefix sums.

This module operates on Arrow batches; ``features.build_training_rows`` runs it on Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Day offset between companies, large enough that no lookback window reaches the previous company.
_COMPANY_SPAN = 2**33


def rebatch_by_company(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by company so that no company spans two batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_company_start = pc.index(
            batch["company_id"], batch["company_id"][-1]
        ).as_py()
        pending = [batch.slice(last_company_start)]
        if last_company_start:
            yield batch.slice(0, last_company_start)
    yield from pending


class Timeline:
    """A batch of complete company ledger histories, sorted by company and due date."""

    def __init__(self, batch: pa.RecordBatch):
        company_ids = batch["company_id"]
        is_boundary = pc.not_equal(company_ids[1:], company_ids[:-1]).to_numpy(
            zero_copy_only=False
        )
        company_index = np.append(0, is_boundary.cumsum())
        self._batch = batch
        self._first = company_index.searchsorted(company_index)
        self._days = {
            name: company_index * _COMPANY_SPAN
            + batch[name].cast(pa.int32()).to_numpy()
            for name in ("issue_date", "due_date", "maturity_date")
        }
        self._orders = {
            name: self._days[name].argsort(kind="stable")
            for name in ("due_date", "maturity_date")
        }
        self._ends = cache(self._search)

    def tenure(self) -> np.ndarray:
        """Return the days since the company's first due date for each row."""
        return self._days["due_date"] - self._days["due_date"][self._first]

    def n_matured(self) -> np.ndarray:
        """Count the company's invoices that matured before each row's issue date."""
        return self._ends("maturity_date", "issue_date", 0) - self._first

    def totals(
        self, column: str, outcome: str, ages_from: str, windows: Sequence[int | None]
    ) -> list[np.ndarray]:
        """Sum an integer column over matured invoices with ``outcome`` in each lookback window."""
        values = pc.if_else(
            pc.equal(self._batch["outcome"], outcome), self._batch[column], 0
        )
        values = values.fill_null(0).to_numpy().astype(np.int64)
        if np.abs(values.astype(float)).sum() >= 2**52:
            # Use Python integers to avoid overflow and precision loss before division.
            values = values.astype(object)
        prefix_sums = {
            name: _running(values[order]) for name, order in self._orders.items()
        }

        def sum_older_than(event_col: str, days: int) -> np.ndarray:
            ends = self._ends(event_col, "issue_date", days)
            return prefix_sums[event_col][ends] - prefix_sums[event_col][self._first]

        matured = sum_older_than("maturity_date", 0)
        sums = [
            matured - sum_older_than(ages_from, days) if days else matured
            for days in windows
        ]
        # Invoices mature in due date order, so the window is empty if more aged out than matured.
        return (
            [np.maximum(total, 0) for total in sums]
            if ages_from == "due_date"
            else sums
        )

    def delay_summaries(
        self, days: int | None
    ) -> Mapping[str, Callable[[], np.ndarray]]:
        """Return lazily evaluated delay statistics over invoices due in the preceding ``days``."""
        is_paid = self._batch["delay"].is_valid().to_numpy(zero_copy_only=False)
        delays = self._batch["delay"].fill_null(0).to_numpy().astype(np.int64)
        start = self._ends("due_date", "due_date", days) if days else self._first
        end = self._ends("due_date", "due_date", 0)
        row_indices = np.arange(len(delays))
        paid_counts = _running(is_paid)

        def sum_over_window(values: np.ndarray) -> np.ndarray:
            prefix_sums = _running(values)
            return prefix_sums[end] - prefix_sums[start]

        return {
            "n": lambda: sum_over_window(is_paid),
            "sum": lambda: sum_over_window(delays),
            "squares": lambda: sum_over_window(delays * delays),
            "aged": lambda: row_indices * sum_over_window(delays)
            - sum_over_window(delays * row_indices),
            "median": lambda: _range_medians(
                delays[is_paid], paid_counts[start], paid_counts[end]
            ),
        }

    def _search(self, event_col: str, anchor_col: str, days_ago: int) -> np.ndarray:
        """Find each row's left insertion point for ``anchor_col - days_ago`` in sorted ``event_col``."""
        return self._days[event_col][self._orders[event_col]].searchsorted(
            self._days[anchor_col] - days_ago
        )


def _running(values: np.ndarray) -> np.ndarray:
    return np.append(0, values.cumsum())


def _range_medians(
    values: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return the median of each range of ``values``, or 0 for an empty range.

    Uses wavelet matrix selection to find the ranks of the two middle values, most significant bit
    first. Each step stably partitions the ranks by that bit, zeros first, and narrows every range
    to the side that contains its middle value.
    """
    distinct, ranks = np.unique(values, return_inverse=True)
    medians = np.zeros(len(start))
    non_empty = np.flatnonzero(end > start)
    size = (end - start)[non_empty]
    start = np.tile(start[non_empty], 2)
    end = np.tile(end[non_empty], 2)
    offsets = np.append((size - 1) // 2, size // 2)
    median_ranks = np.zeros(len(start), np.intp)
    for bit in reversed(range(len(distinct).bit_length())):
        is_low = (ranks >> bit & 1) == 0
        low_counts = _running(is_low)
        low_start = low_counts[start]
        low_end = low_counts[end]
        is_high = offsets >= low_end - low_start
        offsets -= is_high * (low_end - low_start)
        start = np.where(is_high, low_counts[-1] + start - low_start, low_start)
        end = np.where(is_high, low_counts[-1] + end - low_end, low_end)
        median_ranks = 2 * median_ranks + is_high
        ranks = np.append(ranks[is_low], ranks[~is_low])
    medians[non_empty] = distinct[median_ranks].reshape(2, -1).sum(axis=0) / 2
    return medians
