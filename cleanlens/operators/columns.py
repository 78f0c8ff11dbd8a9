"""Projections, renames, casts and row filters."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanlens.functions.scalars import INTEGER_TYPES, parse_number

from cleanlens.functions.scalars import col_of


def project(df: DataFrame, exprs: Mapping[str, Column | str]) -> DataFrame:
    """Select, rename and derive columns in one projection."""
    return df.select(*[col_of(e).alias(name) for name, e in exprs.items()])


def snake_name(name: str) -> str:
    """'Productivity Change (%)' -> 'productivity_change_pct'."""
    s = name.strip().lower()
    s = s.replace("(%)", "pct")
    s = s.replace("(", "").replace(")", "")
    s = s.replace(" ", "_")
    s = re.sub(r"_+", "_", s)
    return s.strip("_")


def standardise_columns(df: DataFrame, style: str = "snake") -> DataFrame:
    """Rename every column to snake case (or only trim and lowercase with ``style='lower'``).

    Raises ``ValueError`` when two columns would get the same name.
    """
    if style == "snake":
        names = [snake_name(c) for c in df.columns]
    elif style == "lower":
        names = [c.strip().lower() for c in df.columns]
    else:
        raise ValueError(f"unknown style {style!r}")
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.toDF(*names)


def drop_columns(df: DataFrame, names: Iterable[str] = (), prefixes: Iterable[str] = ("unnamed",)) -> DataFrame:
    """Drop listed columns when present and any whose lowercased name starts with a prefix."""
    names = set(names)
    prefixes = tuple(p.lower() for p in prefixes)
    doomed = [c for c in df.columns if c in names or c.strip().lower().startswith(prefixes)]
    return df.drop(*doomed) if doomed else df


def merge_case_variants(df: DataFrame, name: str) -> DataFrame:
    """Columns that differ from ``name`` only in case are summed (missing as 0) into ``name``.

    A single matching column is only renamed.
    """
    positions = [i for i, c in enumerate(df.columns) if c.lower() == name.lower()]
    if not positions:
        return df
    if len(positions) == 1:
        i = positions[0]
        cols = list(df.columns)
        cols[i] = name
        return df.toDF(*cols)
    # Rename by position first: Spark resolves names case-blind, so the
    # variants cannot be told apart by name.
    tmp = [f"__c{i}" for i in range(len(df.columns))]
    renamed = df.toDF(*tmp)
    total = None
    for i in positions:
        term = F.coalesce(F.col(tmp[i]), F.lit(0))
        total = term if total is None else total + term
    keep = [F.col(tmp[i]).alias(df.columns[i]) for i in range(len(df.columns)) if i not in positions[1:]]
    keep[positions[0]] = total.alias(name)
    return renamed.select(*keep)


def cast_columns(df: DataFrame, types: Mapping[str, str], lenient_ints: bool = True) -> DataFrame:
    """Cast columns tolerantly; text that is not a plain number gives NULL, and '1.0' gives the integer 1."""
    out = {}
    for name, dtype in types.items():
        if name not in df.columns:
            continue
        c = F.col(name)
        if dtype in ("double", "float") or lenient_ints and dtype in INTEGER_TYPES:
            out[name] = parse_number(c, dtype)
        else:
            out[name] = c.try_cast(dtype)
    return df.withColumns(out)


def filter_rows(df: DataFrame, condition: Column | str) -> DataFrame:
    """Keep rows where the condition holds; NULL counts as false."""
    cond = F.expr(condition) if isinstance(condition, str) else condition
    return df.filter(F.coalesce(cond, F.lit(False)))


def filter_in(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Keep rows whose value is one of ``values`` (exact, case-sensitive)."""
    return df.filter(F.col(column).isin(list(values)))


def filter_missing(df: DataFrame, cols: Sequence[str], keep: bool = False) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``, or keep only those rows when ``keep``."""
    any_null = None
    for c in cols:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else any_null | cond
    if any_null is None:
        return df
    return df.filter(any_null if keep else ~any_null)


def hour_in_range(hour: Column | str, first: int, last: int) -> Column:
    """Inclusive hour range that wraps midnight when ``first > last`` (23 to 5)."""
    h = col_of(hour)
    if first <= last:
        return h.between(first, last)
    return (h >= first) | (h <= last)


def filter_hours(df: DataFrame, column: str, first: int, last: int) -> DataFrame:
    """Keep rows whose hour lies in an inclusive range that may wrap midnight."""
    return df.filter(F.coalesce(hour_in_range(column, first, last), F.lit(False)))


def any_rule(rules: Iterable[Column]) -> Column:
    """True when any rule matches; a rule on a NULL value does not match."""
    out = F.lit(False)
    for r in rules:
        out = out | F.coalesce(r, F.lit(False))
    return out


def drop_outliers(df: DataFrame, rules: Iterable[Column]) -> DataFrame:
    """Drop rows matching any rule; a rule on a NULL value does not match."""
    return df.filter(~any_rule(rules))
