"""Column expressions that conform raw source values to the mart's labels.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them needs Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"
UNKNOWN_STATE = "--"   # document state when the facility state is missing or national
ALL_STATES = "**"      # the total over every state in multi-level facts
ALL_TYPES = 0          # the total over every document type in multi-level snapshots
NATIONAL_STATE = "BR"  # a facility state that names the whole country, not a state
YES = "S"
NO = "N"
INSTITUTION_UNIT_PREFIX = "UNIT:"
INSTITUTION_CODE_PREFIX = "CODE:"

# ASCII whitespace: space, tab, newline, carriage return, vertical tab, form feed.
ASCII_WHITESPACE_RUN = r"[ \t\n\r\x0B\f]+"
DRUG_LABEL_MAX_CHARS = 255


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_yes(c: str | Column) -> Column:
    """True when a flag equals ``'S'``; NULL and any other value are false."""
    return F.coalesce(col(c) == F.lit(YES), F.lit(False))


def blank_or_null(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def document_state(facility_state: str | Column) -> Column:
    """A document's state: the facility's, with NULL and the national code as unknown."""
    s = col(facility_state)
    return F.when(s.isNull() | (s == F.lit(NATIONAL_STATE)), F.lit(UNKNOWN_STATE)).otherwise(s)


def licence_state(state: str | Column) -> Column:
    """A licence's state, NULL reported as the unknown state."""
    return F.coalesce(col(state), F.lit(UNKNOWN_STATE))


def trimmed_or_unknown(c: str | Column) -> Column:
    """Leading and trailing spaces removed; NULL or empty becomes ``UNKNOWN``."""
    t = F.trim(col(c))
    return F.when(blank_or_null(t), F.lit(UNKNOWN)).otherwise(t)


def channel_label(c: str | Column) -> Column:
    """The creation channel as stored (no trimming, case kept); NULL or empty is ``UNKNOWN``."""
    c = col(c)
    return F.when(blank_or_null(c), F.lit(UNKNOWN)).otherwise(c)


def flag_or_no(c: str | Column) -> Column:
    """A flag as stored, NULL or empty becoming ``'N'``."""
    c = col(c)
    return F.when(blank_or_null(c), F.lit(NO)).otherwise(c)


def blank_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def normalized_drug(c: str | Column) -> Column:
    """The mart's drug label for a free-text entry.

    Runs of ASCII whitespace become one space, the ends are trimmed, the text is
    upper-cased with accents kept, NULL or empty becomes ``UNKNOWN`` and the result
    is cut to its first 255 characters. No Unicode normalisation is applied.
    """
    collapsed = F.trim(F.regexp_replace(col(c), ASCII_WHITESPACE_RUN, " "))
    upper = F.upper(collapsed)
    labelled = F.when(blank_or_null(upper), F.lit(UNKNOWN)).otherwise(upper)
    return F.substring(labelled, 1, DRUG_LABEL_MAX_CHARS)


def institution_key(registry_code: str | Column, facility_id: str | Column) -> Column:
    """The registry code when present, else a per-facility key ``UNIT:<facility_id>``."""
    code = col(registry_code)
    return F.when(
        blank_or_null(code),
        F.concat(F.lit(INSTITUTION_UNIT_PREFIX), col(facility_id).cast("string")),
    ).otherwise(code)


def month_of(day: str | Column) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(col(day), "yyyy-MM")


def half_up_ratio(
    numerator: str | Column,
    denominator: str | Column,
    scale: int,
    factor: int = 100,
    zero: float | None = 0.0,
) -> Column:
    """``factor * numerator / denominator`` rounded half up to ``scale`` decimals.

    Computed in exact integer arithmetic (for non-negative counts) and only then
    turned into a double, so that values on a rounding boundary round the same way
    everywhere. A zero denominator gives ``zero`` (NULL when ``zero`` is None).
    """
    n = col(numerator).cast("bigint")
    d = col(denominator).cast("bigint")
    unit = 10 ** scale
    q = F.when(d > 0, _int_div(n * F.lit(2 * factor * unit) + d, d * F.lit(2)))
    value = q.cast("double") / F.lit(float(unit))
    return value if zero is None else F.coalesce(value, F.lit(float(zero)))


def _int_div(a: Column, b: Column) -> Column:
    """Integer division of non-negative longs, exact for any long."""
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def round_half_up(x: str | Column) -> Column:
    """Nearest integer, halves rounded up (towards positive infinity)."""
    return F.floor(col(x).cast("double") + F.lit(0.5)).cast("bigint")
