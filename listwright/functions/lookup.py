"""Literal lookup maps: bureau grade to number, industry name to id.

Both maps are tiny and fixed, so they are inlined as map literals in the
projection (no join, no broadcast).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bureau letter grades and the directory's numeric rating for each.
GRADE_NUMBERS = {
    "A+": 4.2, "A": 4.0, "A-": 3.7,
    "B+": 3.2, "B": 3.0, "B-": 2.7,
    "C+": 2.2, "C": 2.0, "C-": 1.7,
    "D+": 1.2, "D": 1.0, "D-": 0.7,
    "F": 0.0,
}

# Predicted industry names and their ids (double spaces are part of names).
INDUSTRY_IDS = {
    "ac  heating": 1, "appliance": 2, "cleaning services": 3, "plumbing": 5,
    "handyman": 6, "garage  gate": 7, "pest  termite": 8, "locksmith": 12,
    "lawn care": 13, "pool and spa": 14, "movers": 19,
    "construction  remodel": 20, "electrical": 21, "painting": 23,
}
INDUSTRY_NAMES = list(INDUSTRY_IDS)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _map_literal(mapping: dict, value_type: str) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v).cast(value_type)]
    return F.create_map(*pairs)


def grade_number(c) -> Column:
    """Exact, case-sensitive grade to number; anything else is NULL."""
    return F.try_element_at(_map_literal(GRADE_NUMBERS, "double"), _col(c))


def industry_id(c, compat: bool = False) -> Column:
    """Exact industry name to id; unknown names and NULL give NULL.

    ``compat=True`` mirrors the historical loader, which gave 1 and 2 to the
    first two names and 3 to every other value.
    """
    c = _col(c)
    if compat:
        return (F.when(c == "ac  heating", F.lit(1))
                .when(c == "appliance", F.lit(2))
                .otherwise(F.lit(3)).cast("int"))
    return F.try_element_at(_map_literal(INDUSTRY_IDS, "int"), c)
