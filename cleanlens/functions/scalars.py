"""Column-level helpers built only from Spark's built-in expressions.

Each function returns a ``Column`` (``time_features`` returns a DataFrame), so
it stays inside whole-stage code generation and Catalyst can fold and push it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English day names, Monday first; position + 1 is the day order.
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# White space kept by ``normalise_text``: space, tab, newline, vertical tab,
# form feed and carriage return.
_NOT_WORD_OR_SPACE = "[^A-Za-z0-9_ \\t\\n\\x0B\\f\\r]"


def col_of(c: Column | str) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


# A plain decimal number, with an optional sign and exponent.
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
INTEGER_TYPES = ("tinyint", "smallint", "int", "integer", "bigint", "long")


def parse_number(c: Column | str, dtype: str = "double") -> Column:
    """Number from text; anything but a plain decimal number gives NULL.

    A cast alone also accepts ``NaN``, ``Infinity`` and ``5d``. Integers are read
    through double, so '1.0' gives 1 and '1.9' truncates to 1.
    """
    text = col_of(c).cast("string")
    value = F.when(text.rlike(_NUMBER), F.trim(text).try_cast("double"))
    value = F.when(F.abs(value) < float("inf"), value)
    return value if dtype == "double" else value.try_cast(dtype)


def parse_currency(c: Column | str) -> Column:
    """Money written as text ('$8.75 ') to a double; other text becomes NULL."""
    return parse_number(trim_space(F.replace(col_of(c), F.lit("$"), F.lit(""))))


def trim_space(c: Column | str) -> Column:
    """Removes leading and trailing white space of any kind, not only blanks."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def normalise_text(c: Column | str) -> Column:
    """Lowercase, then drop every character that is not an ASCII word character or white space."""
    return F.regexp_replace(F.lower(col_of(c)), _NOT_WORD_OR_SPACE, "")


def truncate_text(c: Column | str, n: int = 100) -> Column:
    """The first ``n`` characters."""
    return F.substring(col_of(c), 1, n)


def parse_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Date from text in ``fmt``; impossible dates and other layouts give NULL."""
    return F.try_to_date(col_of(c), fmt)


def parse_timestamp(c: Column | str) -> Column:
    """Wall-clock timestamp from text or timestamp; junk becomes NULL."""
    return col_of(c).try_cast("timestamp_ntz")


def to_int_lenient(c: Column | str) -> Column:
    """Integer from numeric text: '1.0' gives 1, '1.9' truncates to 1, junk gives NULL."""
    return parse_number(c, "int")


def yes_no_flag(c: Column | str) -> Column:
    """Trimmed, case-blind 'yes' is 1 and 'no' is 0; anything else is read as an integer."""
    key = F.lower(F.trim(col_of(c)))
    return (
        F.when(key == "yes", F.lit(1))
        .when(key == "no", F.lit(0))
        .otherwise(to_int_lenient(col_of(c)))
    )


def day_order(ts: Column | str) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(col_of(ts)) + 1


def day_name(ts: Column | str) -> Column:
    """Full English day name ('Monday')."""
    return F.date_format(col_of(ts), "EEEE")


def time_features(df: DataFrame, ts: str, prefix: str = "pickup") -> DataFrame:
    """Adds date, hour, day name, day order, month, quarter and day type of ``ts``."""
    t = F.col(ts)
    return df.withColumns(
        {
            f"{prefix}_date": F.to_date(t),
            f"{prefix}_hour": F.hour(t),
            f"{prefix}_day": day_name(t),
            f"{prefix}_day_order": day_order(t),
            f"{prefix}_month": F.month(t),
            f"{prefix}_quarter": F.quarter(t),
            f"{prefix}_day_type": F.when(F.weekday(t) >= 5, "Weekend").otherwise("Weekday"),
        }
    )


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed whole days from ``start`` to ``end``."""
    return F.datediff(col_of(end), col_of(start))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Signed fractional wall-clock minutes from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end)) / F.lit(60_000_000.0)


def hours_to_hhmm(c: Column | str) -> Column:
    """Decimal hours to 'HH:MM' with half-even minute rounding and no wrap past 24."""
    minutes = F.bround(col_of(c) * 60).cast("long")
    text = F.format_string("%02d:%02d", F.floor(minutes / 60), F.pmod(minutes, F.lit(60)))
    return F.when(col_of(c).isNotNull(), text)


def label_by_rules(rules: Sequence[tuple[Column, str]], default: str | None) -> Column:
    """First matching rule gives the label; otherwise (or on NULL input) the default."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def bin_values(c: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins (edges[i], edges[i+1]], the first bin also holding its low edge.

    ``edges`` may end with ``float('inf')``. Values outside every bin get NULL.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per pair of adjacent edges")
    x = col_of(c)
    expr = None
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        low_ok = x >= F.lit(lo) if i == 0 else x > F.lit(lo)
        cond = low_ok if hi == float("inf") else low_ok & (x <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def map_codes(c: Column | str, labels: Mapping[int, str], fallback_prefix: str = "Type ") -> Column:
    """Code to label through a literal map; unknown codes read '<prefix><code>'."""
    pairs = []
    for code, label in labels.items():
        pairs += [F.lit(code), F.lit(label)]
    x = col_of(c)
    return F.coalesce(
        F.try_element_at(F.create_map(*pairs), x),
        F.concat(F.lit(fallback_prefix), x.cast("string")),
    )


def ratio(num: Column | str, den: Column | str, scale: float = 1.0, smooth: float = 0.0) -> Column:
    """(num + smooth) / (den + smooth) * scale; NULL instead of a division by zero."""
    n, d = col_of(num), col_of(den)
    if smooth:
        n, d = n + F.lit(smooth), d + F.lit(smooth)
    out = F.try_divide(n.cast("double"), d)
    return out * F.lit(scale) if scale != 1 else out


def round_half_even(c: Column | str, digits: int = 0) -> Column:
    """Half-to-even rounding of the value's decimal form (12.345 gives 12.34)."""
    return F.bround(col_of(c), digits)


def round_half_up(c: Column | str, digits: int = 0) -> Column:
    """Half-away-from-zero rounding of the value's decimal form."""
    return F.round(col_of(c), digits)


def round_value(c: Column | str, digits: int = 0, mode: str = "half_even") -> Column:
    """Rounds to ``digits`` places, ``mode`` 'half_even' (banker's) or 'half_up' (away from zero)."""
    if mode == "half_even":
        return round_half_even(c, digits)
    if mode == "half_up":
        return round_half_up(c, digits)
    raise ValueError(f"unknown rounding mode {mode!r}")


def row_sum(cols: Sequence[Column | str]) -> Column:
    """Sum across columns with NULL counted as 0."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(col_of(c), F.lit(0))
    return total
