"""Helper columns beside whatever columns a table has."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame


def unused(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as make it differ from all columns of ``df``, in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def aside(df: DataFrame, names: Iterable[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work(df)``, with columns of ``df`` called ``names`` under other names meanwhile, so that work may use those."""
    names = {n.lower() for n in names}
    moved = {c: unused(df, f"_kept_{c}") for c in df.columns if c.lower() in names}
    return work(df.withColumnsRenamed(moved)).withColumnsRenamed({new: old for old, new in moved.items()})
