"""Column reshaping: drop, keep, select, rename, derive and text filters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """Column reference that tolerates dots, spaces and parentheses in names."""
    return F.col(f"`{name}`")


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove the listed columns, keeping table order; absent names are ignored."""
    gone = set(names)
    return df.select(*[quoted(c) for c in df.columns if c not in gone])


def keep_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep the listed columns in table order; absent names are ignored."""
    wanted = set(names)
    return df.select(*[quoted(c) for c in df.columns if c in wanted])


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Project in list order; an absent name raises an analysis error."""
    return df.select(*[quoted(c) for c in names])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns all at once, keeping their positions.

    ``{a: b, b: c}`` on columns ``a, b`` gives ``b, c``. A result with two
    columns of the same name, or of names that differ only in case, is
    rejected.
    """
    new_names = [mapping.get(c, c) for c in df.columns]
    seen: set[str] = set()
    for name in new_names:
        if name.lower() in seen:
            raise ValueError(f"renaming would create two columns named {name!r}")
        seen.add(name.lower())
    return df.toDF(*new_names)


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Append computed columns in one projection."""
    return df.withColumns(dict(exprs))


def filter_contains(df: DataFrame, column: str, text: str) -> DataFrame:
    """Keep rows whose value, written as text, contains ``text``.

    Nulls are dropped. For a year column, '2008' also matches 12008.
    """
    return df.where(quoted(column).cast("string").contains(text))
