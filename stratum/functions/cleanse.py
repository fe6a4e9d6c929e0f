"""Cleansing and conforming rules as Spark Column expressions.

Each function takes and returns ``Column`` objects, so rules compose inside a
single ``select`` and stay in whole-stage code generation (no Python UDF).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "n/a"

# Code lists used by silver.  Keys are compared after trimming spaces and
# upper-casing (or trimming only, for countries).
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
GENDER_CODES = {"F": "Female", "M": "Male"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER_SYNONYMS = {"Female": ("F", "FEMALE"), "Male": ("M", "MALE")}
COUNTRY_ALIASES = {"Germany": ("DE",), "United States": ("US", "USA")}

# The category id is the first five characters of a product key; the product
# number starts at character seven.
CATEGORY_ID_WIDTH = 5
# Legacy prefix on ERP demographic customer ids.
LEGACY_ID_PREFIX = "NAS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs and NBSP stay)."""
    return F.trim(_col(c))


def decode_codes(c: Column | str, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Trim, upper-case and map a closed code list; anything else gives ``default``."""
    key = F.upper(trim_spaces(c))
    out = None
    for code, label in mapping.items():
        out = (F.when(key == F.lit(code), F.lit(label)) if out is None
               else out.when(key == F.lit(code), F.lit(label)))
    return out.otherwise(F.lit(default))


def decode_synonyms(c: Column | str, groups: Mapping[str, Iterable[str]],
                    default: str = UNKNOWN) -> Column:
    """Like :func:`decode_codes` but with several spellings per label."""
    key = F.upper(trim_spaces(c))
    out = None
    for label, codes in groups.items():
        cond = key.isin(list(codes))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def normalize_aliases(c: Column | str, aliases: Mapping[str, Iterable[str]],
                      blank: str = UNKNOWN) -> Column:
    """Open list, case-sensitive: known aliases map, blanks and NULL give ``blank``,
    anything else passes through trimmed."""
    key = trim_spaces(c)
    out = F.when(key.isNull() | (key == F.lit("")), F.lit(blank))
    for label, codes in aliases.items():
        out = out.when(key.isin(list(codes)), F.lit(label))
    return out.otherwise(key)


def category_id(key: Column | str, width: int = CATEGORY_ID_WIDTH) -> Column:
    """Characters 1..width of a composite key with '-' turned into '_'."""
    return F.translate(F.substring(_col(key), 1, width), "-", "_")


def product_number(key: Column | str, width: int = CATEGORY_ID_WIDTH) -> Column:
    """Characters from width + 2 on (the separator after the category is dropped)."""
    return F.substr(_col(key), F.lit(width + 2))


def strip_prefix(c: Column | str, prefix: str = LEGACY_ID_PREFIX) -> Column:
    """Remove one leading ``prefix``, case-sensitively and without trimming."""
    c = _col(c)
    return F.when(c.startswith(prefix), F.substr(c, F.lit(len(prefix) + 1))).otherwise(c)


def strip_separator(c: Column | str, sep: str = "-") -> Column:
    """Remove every occurrence of ``sep``."""
    return F.replace(_col(c), F.lit(sep))


def default_nulls(c: Column | str, value) -> Column:
    """Replace NULL with ``value``; every other value is kept."""
    return F.coalesce(_col(c), F.lit(value))


def parse_int_date(c: Column | str) -> Column:
    """An integer ``yyyyMMdd`` as a date.

    NULL when the value is NULL, 0, or its decimal text (minus sign counted) is
    not eight characters long.  The date is built arithmetically from the
    digits (cheaper than a text pattern); an eight-character value that is no
    calendar date fails the job, with or without ANSI mode.
    """
    c = _col(c)
    eight = (c != 0) & (F.length(c.cast("string")) == 8)
    year = F.floor(c / 10000).cast("int")
    month = (F.floor(c / 100) % 100).cast("int")
    day = (c % 100).cast("int")
    impossible = F.raise_error(F.concat(F.lit("not a calendar date: "), c.cast("string")))
    return F.when(eight, F.coalesce(F.make_date(year, month, day), impossible))


def null_future_dates(c: Column | str, as_of: Column | str | None = None) -> Column:
    """NULL for dates after ``as_of`` (default today); ``as_of`` itself stays."""
    limit = F.current_date() if as_of is None else (
        F.to_date(F.lit(as_of)) if isinstance(as_of, str) else as_of)
    c = _col(c)
    return F.when(c <= limit, c)


def repair_amount(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Quantity times absolute price when the amount is NULL, not positive, or
    differs from that product; a comparison involving NULL keeps the amount."""
    sales, qty, price = _col(sales), _col(qty), _col(price)
    expected = qty * F.abs(price)
    bad = sales.isNull() | (sales <= 0) | (sales != expected)
    return F.when(bad, expected).otherwise(sales)


def _exact_quotient(sales: Column, qty: Column) -> Column:
    return F.try_divide(sales.cast("decimal(20,0)"), qty.cast("decimal(20,0)"))


def repair_price(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Raw amount over quantity, rounded half away from zero, when the price is
    NULL or not positive; NULL when quantity is 0 or NULL."""
    sales, qty, price = _col(sales), _col(qty), _col(price)
    derived = F.round(_exact_quotient(sales, qty), 0).cast("bigint")
    return F.when(price.isNull() | (price <= 0), derived).otherwise(price)


def derived_price_unrounded(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """As :func:`repair_price` but without rounding, as a double (for inspection)."""
    sales, qty, price = _col(sales), _col(qty), _col(price)
    derived = _exact_quotient(sales, qty).cast("double")
    return F.when(price.isNull() | (price <= 0), derived).otherwise(price.cast("double"))


def prefer_source(primary: Column | str, fallback: Column | str, unknown: str = UNKNOWN) -> Column:
    """The primary value unless it is ``unknown``; then the fallback; then ``unknown``."""
    primary, fallback = _col(primary), _col(fallback)
    return F.when(primary != F.lit(unknown), primary).otherwise(
        F.coalesce(fallback, F.lit(unknown)))
