"""Brazilian company tax IDs (CNPJ): an 8-digit company root, 4-digit branch and 2 check digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lpad, overlay, substring, when


def normalize_tax_id(raw: Column) -> Column:
    """Pad the ID to 14 digits to restore leading zeros. Return null unless it is 1 to 14 digits."""
    return when(raw.rlike(r"\A[0-9]{1,14}\z"), lpad(raw, 14, "0"))


def company_id(raw: Column) -> Column:
    """Return the company root shared by all branches as ``NN.NNN.NNN``, or null if invalid."""
    return _apply_format_mask(substring(normalize_tax_id(raw), 1, 8), "NN.NNN.NNN")


def format_tax_id(raw: Column) -> Column:
    """Return the full ID as ``NN.NNN.NNN/NNNN-NN``, or null if invalid."""
    return _apply_format_mask(normalize_tax_id(raw), "NN.NNN.NNN/NNNN-NN")


def _apply_format_mask(digits: Column, mask: str) -> Column:
    for position, char in enumerate(mask, start=1):
        if char != "N":
            digits = overlay(digits, lit(char), position, 0)
    return digits
