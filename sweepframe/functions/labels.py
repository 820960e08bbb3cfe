"""Canonical names for labels typed by hand."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numbers import col_of, strip_ws

# Regulator topologies in their canonical spelling.
TOPOLOGIES = ["Series Regulator", "Shunt Regulator", "PWM", "Shunt Regulator + Load", "MPP + Shunt"]

# Battery labels as typed in lab sheets, and their canonical chemistry names.
BATTERY_LABELS = {"Li polymer": "LiPo", "pb battery": "Lead-acid", "NiZn": "NiZn", "NiMH": "NiMH"}


def canonical_name(c: Column | str, names: list[str]) -> Column:
    """Trimmed, case-insensitive match against ``names``; returns the canonical spelling or NULL."""
    lookup = F.create_map(*chain.from_iterable((F.lit(n.lower()), F.lit(n)) for n in names))
    return F.try_element_at(lookup, F.lower(strip_ws(c)))


def map_label(c: Column | str, mapping: dict[str, str]) -> Column:
    """Trimmed, exact match of a label; NULL for an unknown label."""
    lookup = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    return F.try_element_at(lookup, strip_ws(col_of(c)))
