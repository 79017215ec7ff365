"""Column rules for reading dirty text into typed values.

All functions return Spark Columns built from built-in expressions, so they
run inside whole-stage codegen and behave the same with ANSI mode on or off
(every cast is a ``try_`` form).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day formats accepted for raw dates, in the order they are tried, each with
# the exact shape of text it accepts.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd-MM-yyyy")
DATE_SHAPES = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "yyyy/MM/dd": r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$",
    "dd-MM-yyyy": r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$",
}

# A plain decimal number: optional sign, digits, optional point, optional
# exponent, with white space allowed around it. Decimal commas, 'NaN',
# 'Infinity' and the like do not match.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

MONEY_TYPE = "decimal(18,6)"
RATE_TYPE = "decimal(14,8)"

# Wide enough to hold any amount before rounding to its final scale.
_WIDE = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """First format giving a real calendar date, else NULL ('31-02-2030' is NULL).

    Each format is tried only on text of its shape, so the date parser runs
    (and fails) only on plausible text instead of on every row.
    """
    c = _col(c)
    return F.coalesce(*[F.when(c.rlike(DATE_SHAPES[fmt]), F.try_to_date(c, fmt)) for fmt in formats])


def is_number_text(c: Column | str) -> Column:
    """True when the text is a plain decimal number; NULL input gives False."""
    return F.coalesce(_col(c).rlike(NUMBER_PATTERN), F.lit(False))


def parse_number(c: Column | str) -> Column:
    """The exact value of a plain decimal number as decimal(38,18), else NULL."""
    c = _col(c)
    return F.when(is_number_text(c), F.trim(c).try_cast(_WIDE))


def parse_whole(c: Column | str, to_type: str) -> Column:
    """A whole number however it is written ('7', '7.0', '7E0'); fractions and what doesn't fit give NULL."""
    value = parse_number(c)
    return F.when(value == F.floor(value), value.try_cast(to_type))


def round_half_up(value: Column, scale: int, to_type: str) -> Column:
    """Round half away from zero (Spark's decimal ``round``) and narrow the type."""
    return F.round(value, scale).try_cast(to_type)


def parse_money(c: Column | str) -> Column:
    """Money text as decimal(18,6), rounded half away from zero; bad text gives NULL.

    Casting the text straight to the target decimal rounds half up in one
    step, with no wide intermediate value.
    """
    c = _col(c)
    return F.when(is_number_text(c), F.trim(c).try_cast(MONEY_TYPE))


def parse_rate(c: Column | str) -> Column:
    """Rate text as decimal(14,8), rounded half away from zero; bad text gives NULL."""
    c = _col(c)
    return F.when(is_number_text(c), F.trim(c).try_cast(RATE_TYPE))


def strip_non_alnum(c: Column | str) -> Column:
    """Delete every character that is not an ASCII letter or digit ('€' becomes '')."""
    return F.regexp_replace(_col(c), "[^a-zA-Z0-9]", "")


def classify_currency_as_written(label: Column | str, local: str = "LKR", default: str = "EUR") -> Column:
    """Historical two-way class: local when the stripped label starts with
    'local' or contains 'LOCAL' (case-sensitive); everything else, NULL and
    empty included, is the default currency. Never NULL."""
    stripped = strip_non_alnum(label)
    return F.when(stripped.rlike("^local|LOCAL"), F.lit(local)).otherwise(F.lit(default))


def is_local_label(label: Column | str) -> Column:
    """Corrected class: the stripped label contains 'local' in any case. Never NULL."""
    stripped = strip_non_alnum(label)
    return F.coalesce(F.lower(stripped).contains("local"), F.lit(False))


def trim_space(c: Column | str) -> Column:
    """Remove surrounding white space (tabs and newlines too, unlike ``trim``)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def split_shop_name(name: Column | str) -> tuple[Column, Column]:
    """Split '<brand> <market>' at every single space into (brand, market).

    'Brimlow Home DE' gives ('Brimlow', 'Home'); two spaces give market '';
    one word gives market NULL; NULL gives (NULL, NULL).
    """
    parts = F.split(_col(name), " ", -1)
    return F.get(parts, 0), F.get(parts, 1)


def normalize_category(c: Column | str) -> Column:
    """Merge case, underscore and spacing variants of a category label.

    Underscores become spaces, surrounding white space goes, inner runs of
    white space become one space, then the text is lower-cased with Unicode
    rules. Empty results and 'nan' give NULL.
    """
    text = F.regexp_replace(_col(c), "_", " ")
    text = F.regexp_replace(trim_space(text), r"\s+", " ")
    text = F.lower(text)
    return F.when((text == "") | (text == "nan"), F.lit(None).cast("string")).otherwise(text)


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
