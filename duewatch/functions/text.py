"""Text normalization for free-text fields and column headers."""

from __future__ import annotations

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, octet_length, regexp_replace, translate, when

# Code point ranges covering accented Latin, Greek and Cyrillic letters.
_ACCENTED_RANGES = (range(0x00C0, 0x0530), range(0x1E00, 0x2000))

# Word boundaries in a header: a space, a hyphen, or a case change as in dataConsulta and CNPJFrota.
_WORD_BREAK = r"[ -]|(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])"


def fold(text: Column) -> Column:
    """Lowercase ``text`` and strip its accents, whether precomposed or combining."""
    accented, unaccented = _build_accent_table()
    lower = F.lower(text)
    stripped = regexp_replace(translate(lower, accented, unaccented), r"\p{Mn}", "")
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower).otherwise(stripped)


def snake_case(header: Column) -> Column:
    """Convert a raw header to unaccented snake case, e.g. ``FimPeriodo`` to ``fim_periodo``."""
    return fold(regexp_replace(header, _WORD_BREAK, "_"))


def snake_case_name(header: str) -> str:
    """Apply the ``snake_case`` conversion to a column name given as a Python string."""
    decomposed = unicodedata.normalize("NFD", re.sub(_WORD_BREAK, "_", header).lower())
    return "".join(char for char in decomposed if unicodedata.category(char) != "Mn")


@cache
def _build_accent_table() -> tuple[str, str]:
    """Return the decomposable lowercase letters and their base letters, for ``F.translate``."""
    chars = (
        chr(code_point)
        for code_points in _ACCENTED_RANGES
        for code_point in code_points
    )
    decompositions = {
        char: unicodedata.normalize("NFD", char) for char in chars if char.islower()
    }
    base_letters = {
        char: nfd[0] for char, nfd in decompositions.items() if len(nfd) > 1
    }
    return "".join(base_letters), "".join(base_letters.values())
