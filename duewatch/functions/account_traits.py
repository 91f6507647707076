"""The four fleet account attributes in a company profile. All expressions propagate nulls."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lower, substring_index, when

# Job title keywords by role, in priority order. Keywords are matched as substrings.
ROLE_KEYWORDS = {
    "owner": ("president", "prop", "dono", "dona"),
    "partner": ("soc", "ceo"),
    "director": ("dir", "execut"),
    "manager": ("ger", "ges", "sup", "coord", "adm"),
}

# Public email providers, including the common misspelling "gmai".
PUBLIC_MAIL_PROVIDERS = tuple(
    "bol globo gmai gmail hotmail icloud live msn outlook yahoo".split()
)

# States with too few customers for their own category are grouped under one label.
OTHER_STATES = tuple("AC AL AM AP CE DF MA MS MT PA PE PI RN RO RR SE TO".split())
OTHER_STATES_LABEL = "Outros"

# Place names treated as capitals.
CAPITALS = (
    "aracaju",
    "belem",
    "belo horizonte",
    "boa vista",
    "brasilia",
    "campo grande",
    "cuiaba",
    "curitiba",
    "distrito federal",
    "florianopolis",
    "fortaleza",
    "goiania",
    "joao pessoa",
    "macapa",
    "maceio",
    "manaus",
    "natal",
    "porto alegre",
    "porto velho",
    "recife",
    "rio branco",
    "rio de janeiro",
    "salvador",
    "sao luis",
    "sao paulo",
    "teresina",
    "vitoria",
)


def owner_role(
    normalized_title: Column, role_keywords: Mapping[str, Sequence[str]] = ROLE_KEYWORDS
) -> Column:
    """Map a job title normalized by ``fold`` to a role. The string ``nan`` is treated as null."""
    matches = [
        when(
            reduce(or_, [normalized_title.contains(keyword) for keyword in keywords]),
            role,
        )
        for role, keywords in role_keywords.items()
    ]
    return coalesce(*matches, when(normalized_title != "nan", "other"))


def corporate_email(
    address: Column, providers: Sequence[str] = PUBLIC_MAIL_PROVIDERS
) -> Column:
    """Return 0 if the text between the last ``@`` and the next dot is a public provider, else 1."""
    provider = substring_index(substring_index(address, "@", -1), ".", 1)
    return (~provider.isin(*providers)).cast("int")


def pooled_state(state: Column, pooled: Sequence[str] = OTHER_STATES) -> Column:
    """Map states in ``pooled`` to ``OTHER_STATES_LABEL``, leaving other values unchanged."""
    return when(state.isin(*pooled), OTHER_STATES_LABEL).otherwise(state)


def in_capital(city: Column, capitals: Sequence[str] = CAPITALS) -> Column:
    """Return 1 if the lowercased city is in ``capitals``, else 0. Accents are not stripped."""
    return lower(city).isin(*capitals).cast("int")
