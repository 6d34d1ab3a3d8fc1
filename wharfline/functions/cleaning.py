"""Column-level cleaning steps, all built from JVM-side ``pyspark.sql.functions``.

Each helper returns a ``Column`` or a ``DataFrame`` transformation, so the work
stays inside whole-stage code generation; none of them uses a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shipment weights arrive in kilograms or pounds; one pound is exactly this many kilograms.
POUND_IN_KG = 0.45359237

# Ship-to labels that orders use in place of the two London track sites.
SHIP_TO_LABELS = {"LT-1": "London Track 1", "LT-2": "London Track 2"}

# Timestamp written for an unknown predicted or actual shipment arrival.
EPOCH_DEFAULT = "1970-01-01 00:00:00"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a constant per column; the empty string is a value and stays."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in defaults.items()})


def recode(c: str | Column, mapping: Mapping[str, str], default: str | None) -> Column:
    """Exact, case-sensitive recode; anything unlisted (NULL included) becomes ``default``."""
    expr = None
    column = col_of(c)
    for src, dst in mapping.items():
        expr = F.when(column == F.lit(src), F.lit(dst)) if expr is None else expr.when(column == F.lit(src), F.lit(dst))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def parse_timestamp(c: str | Column, strict: bool = True) -> Column:
    """ISO date or date-time text to ``timestamp_ntz``.

    'YYYY-MM-DD' is midnight; a space or 'T' may separate date and time; fractional seconds are
    kept.  With ``strict`` the cast is ANSI, so unreadable text fails the job; otherwise it
    yields NULL (used to route bad rows to quarantine).
    """
    column = col_of(c)
    return column.cast("timestamp_ntz") if strict else column.try_cast("timestamp_ntz")


def parse_timestamps(df: DataFrame, cols: Iterable[str], strict: bool = True) -> DataFrame:
    return df.withColumns({c: parse_timestamp(c, strict) for c in cols})


def to_day(c: str | Column) -> Column:
    """Calendar day of a timestamp (time of day dropped)."""
    return col_of(c).cast("date")


def date_parts(day: str | Column) -> dict[str, Column]:
    """Calendar parts of a date: year, quarter, month, day of month and weekday with Sunday = 0."""
    d = col_of(day)
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "dayOfWeek": (F.dayofweek(d) - 1).cast("int"),
    }


def update_where(df: DataFrame, condition: Column, values: Mapping[str, object]) -> DataFrame:
    """The ``UPDATE ... SET ... WHERE`` of a row store, as a new snapshot of the table."""
    return df.withColumns({c: F.when(condition, F.lit(v)).otherwise(F.col(c)) for c, v in values.items()})


def conditional_column(df: DataFrame, source: str, condition: Column, value: object, out: str) -> DataFrame:
    """Derive ``out`` from ``source`` by a ``CASE``: ``value`` where ``condition`` holds."""
    return df.withColumn(out, F.when(condition, F.lit(value)).otherwise(F.col(source)))


def blank_to_null(c: str | Column) -> Column:
    """Trim leading and trailing white space; NULL when nothing is left."""
    trimmed = trim_ws(col_of(c).cast("string"))
    return F.when(trimmed == F.lit(""), F.lit(None).cast("string")).otherwise(trimmed)


def clean_text(c: str | Column, default: str | None = None) -> Column:
    """Trimmed text with blanks as NULL, then an optional default such as 'UNKNOWN'."""
    cleaned = blank_to_null(c)
    return F.coalesce(cleaned, F.lit(default)) if default is not None else cleaned


# Characters removed as leading or trailing white space: blank, tab, line feed, vertical tab,
# form feed, carriage return, no-break space.
WHITESPACE = " \t\n\x0b\x0c\r\u00a0"


def trim_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (any of ``WHITESPACE``, not only blanks)."""
    return F.trim(col_of(c), F.lit(WHITESPACE))


def standard_key(c: str | Column) -> Column:
    """The standard form of an identifier: white space trimmed, upper-cased."""
    return F.upper(trim_ws(c))


def standard_label(c: str | Column, missing: str | None = "UNKNOWN") -> Column:
    """Trimmed, upper-cased text; NULL or blank becomes ``missing``."""
    s = F.upper(blank_to_null(c))
    return F.coalesce(s, F.lit(missing)) if missing is not None else s


def weight_in_kg(weight: str | Column, units: str | Column) -> Column:
    """Weight in kilograms for 'KG' and 'LB' rows; NULL for any other or missing unit."""
    w = col_of(weight).cast("double")
    u = col_of(units)
    return F.when(u == F.lit("KG"), w).when(u == F.lit("LB"), w * F.lit(POUND_IN_KG))


def month_text(c: str | Column) -> Column:
    """'YYYY-MM' of a date or timestamp."""
    return F.date_format(col_of(c), "yyyy-MM")
