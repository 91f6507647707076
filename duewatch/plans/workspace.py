"""Input table access and result storage for jobs."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from duewatch import __version__
from duewatch.functions.business_days import BusinessCalendar
from duewatch.operators.ledger import build_settled_ledger
from duewatch.operators.profiles import build_company_profiles
from duewatch.sources import files
from duewatch.sources.inputs import input_path, read_input
from duewatch.sources.scratch import shared_folder
from duewatch.sources.tables import (
    COMPACT_WRITE_OPTIONS,
    load_table,
    save_table,
    read_saved_key,
)

log = logging.getLogger(__name__)

# Input tables that the ledger and the feature tables depend on.
LEDGER_INPUTS = ("invoices", "holidays")
FEATURE_INPUTS = (*LEDGER_INPUTS, "fleet_accounts")


class Workspace:
    """Reads inputs from ``data_dir`` and saves results to ``out_dir`` or a new shared directory.

    Jobs that share an ``out_dir`` reuse each other's saved results, provided they are complete
    and were built from the same inputs and settings. ``invoices_dir`` overrides the location of
    the invoices when they are stored separately from the other input tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None,
        out_dir: str | None = None,
        invoices_dir: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._out_dir = out_dir
        self._invoices_dir = invoices_dir or data_dir
        self._states: dict[str, str] = {}

    @cached_property
    def out_dir(self) -> str:
        """The output directory for saved results."""
        return str(
            self._out_dir or files.join(shared_folder(self.spark), f"run-{uuid4().hex}")
        )

    @cached_property
    def calendar(self) -> BusinessCalendar:
        """The business-day calendar built from the holidays table."""
        return BusinessCalendar.from_table(self.input("holidays"))

    @cached_property
    def n_invoices(self) -> int:
        """The raw invoice count, a cheap upper bound on the row count of any ledger."""
        return self.input("invoices").count()

    def input(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return read_input(self.spark, self.folder_of(name), name)

    def ledger(self, num_tasks: int | None = None) -> DataFrame:
        """Build the settled ledger from the input tables, using ``num_tasks`` tasks if given."""
        return build_settled_ledger(self.input("invoices"), self.calendar, num_tasks)

    def profiles(self) -> DataFrame:
        """Build the company profiles from the input tables."""
        return build_company_profiles(self.input("fleet_accounts"))

    def path(self, *parts: str) -> str:
        """Return the path of a result under ``out_dir``."""
        return files.join(self.out_dir, *parts)

    def key(self, inputs: Sequence[str], *settings: object) -> str:
        """Compute a cache key from ``settings`` and the file fingerprints of the ``inputs`` tables.

        Each table's files are listed only once, so all results of a job refer to the same state.
        """
        for name in set(inputs) - self._states.keys():
            path = input_path(self.spark, self.folder_of(name), name)
            self._states[name] = files.fingerprint(self.spark, path)
        fingerprints = [self._states[name] for name in inputs]
        return hashlib.sha256(
            repr((__version__, fingerprints, settings)).encode()
        ).hexdigest()[:20]

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the result ``name`` and return the saved table."""
        return save_table(df, self.path(name), partition_by=partition_by)

    def saved(self, name: str, cache_key: str | None = None) -> DataFrame | None:
        """Load the result ``name`` if it is complete and matches ``cache_key``, else None."""
        return load_table(self.spark, self.path(name), cache_key)

    def required(self, name: str) -> DataFrame:
        """Load the result ``name`` saved by an earlier job. Never builds it; raises if missing."""
        df = self.saved(name)
        if df is None:
            raise FileNotFoundError(f"{name} has not been saved in {self.out_dir}")
        return df

    def key_of_saved(self, names: Sequence[str], *settings: object) -> str:
        """Compute a cache key for a result derived from the saved results ``names``."""
        for name in names:
            self.required(name)
        return self.key(
            [],
            [read_saved_key(self.spark, self.path(name)) for name in names],
            *settings,
        )

    def result(
        self,
        name: str,
        cache_key: str,
        build: Callable[[], DataFrame],
        rebuild: bool = False,
    ) -> DataFrame:
        """Return the saved result ``name``, building it if missing, stale or ``rebuild`` is set."""
        df = None if rebuild else self.saved(name, cache_key)
        log.info("%s %s", "building" if df is None else "reusing", self.path(name))
        return (
            save_table(
                build(), self.path(name), cache_key, options=COMPACT_WRITE_OPTIONS
            )
            if df is None
            else df
        )

    def folder_of(self, name: str) -> str:
        """Return the directory containing the input table ``name``."""
        return self._invoices_dir if name == "invoices" else self.data_dir
