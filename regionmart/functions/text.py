"""Safe parsing of spreadsheet text: malformed numbers and dates become null.

Spark's built-in casts are too lenient for published data: they accept `12d` and `NaN` as numbers
and `2024` as a date. Each cast is therefore guarded by a regex. The `*_sql` functions return SQL
strings so that catalog views and DataFrames share one definition. They accept a column name or
any SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, expr, lit, lower, regexp_replace

# Possessive quantifiers prevent backtracking, keeping matching linear in the input length.
NUMBER_PATTERN = r"^\s*+[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
DATE_PATTERN = r"^\s*+(?!0000)\d{4}-\d\d-\d\d(?:[ T]|\s*+\z)"

# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def quoted(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number_sql(text: str) -> str:
    """Build SQL to parse a finite double, allowing a sign, exponent and surrounding whitespace."""
    # Modulo infinity leaves finite values unchanged and turns an overflow into NaN, which avoids
    # a second cast to check for it.
    finite_expr = f"nanvl(try_cast({text} AS DOUBLE) % double('inf'), NULL)"
    return f"CASE WHEN {text} RLIKE r'{NUMBER_PATTERN}' THEN {finite_expr} END"


def whole_number_sql(text: str) -> str:
    """Build SQL to parse a bigint, rounding ties away from zero. Overflow yields null.

    Rounding uses a decimal cast so that large counts keep full precision. The double cast only
    guards against exponents outside the decimal range.
    """
    magnitude = f"abs(try_cast({text} AS DOUBLE))"
    rounded = f"try_cast(try_cast({text} AS DECIMAL(38, 0)) AS BIGINT)"
    return (
        f"CASE WHEN {text} RLIKE r'{NUMBER_PATTERN}' THEN "
        f"CASE WHEN {magnitude} < 0.25D THEN 0L WHEN {magnitude} < 1e19 THEN {rounded} END END"
    )


def date_sql(text: str) -> str:
    """Build SQL to parse a valid `yyyy-MM-dd`, ignoring any suffix starting with a space or `T`."""
    return f"CASE WHEN {text} RLIKE r'{DATE_PATTERN}' THEN try_cast({text} AS DATE) END"


def normalise_region_sql(text: str) -> str:
    """The spelling under which sources are joined: upper case, without outer spaces."""
    return f"upper(trim({text}))"


def as_number(text: str) -> Column:
    return expr(number_sql(text))


def as_whole_number(text: str) -> Column:
    return expr(whole_number_sql(text))


def as_date(text: str) -> Column:
    return expr(date_sql(text))


def normalise_region(text: str = "region") -> Column:
    return expr(normalise_region_sql(text))


def stripped(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. SQL's `trim` only removes plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalised_header(text: Column | str) -> Column:
    """Strip and lower-case a header, replacing each run of internal whitespace with `_`."""
    return regexp_replace(lower(stripped(text)), f"[{WHITE_SPACE}]+", "_")
