"""Columns to a string map and back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_string_map(columns: Sequence[str]) -> Column:
    """A ``map<string,string>`` of column name to value text; null values are left out."""
    pairs = []
    for c in columns:
        pairs += [F.lit(c), F.col(c).cast("string")]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())


def from_string_map(fields: Column, types: dict[str, str]) -> list[Column]:
    """Typed columns read back from a string map; an absent key gives null."""
    return [F.try_element_at(fields, F.lit(name)).try_cast(t).alias(name) for name, t in types.items()]
