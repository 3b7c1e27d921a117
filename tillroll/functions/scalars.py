"""Scalar column expressions: dates, money rounding, text tokens, validators.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
it stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Far-future date that stands for "no next stock-take".
OPEN_END_DATE = _dt.date(2099, 1, 1)

# Characters a lookup request's product list loses before splitting on
# commas: full stop, exclamation and question marks, both quote marks, space.
LOOKUP_STRIP_CHARS = ".!?'\" "

# Prices and numbers of units as exact decimals; their product fits 38 digits without rounding.
# A price of 10**10 or more, or 10**14 units, fails the cast.
PRICE, UNITS, WORTH = "decimal(23,13)", "decimal(14,0)", "decimal(38,13)"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: str | Column) -> Column:
    """First day of the month as a date (``date_trunc`` would give a timestamp)."""
    return F.trunc(col_(c), "month")


def fill_open_end(c: str | Column) -> Column:
    """A missing next stock-take date becomes 2099-01-01."""
    return F.coalesce(col_(c), F.lit(OPEN_END_DATE))


def exact_price(c: str | Column) -> Column:
    """A double price as an exact decimal."""
    return col_(c).cast(PRICE)


def exact_worth(price: str | Column, units: str | Column) -> Column:
    """Price times units as an exact decimal, so sums do not depend on order."""
    return exact_price(price) * col_(units).cast(UNITS)


def round_half_even_long(c: str | Column) -> Column:
    """Implicit cast of a number to ``int8``: round half to even, not truncate."""
    return F.bround(col_(c), 0).cast("long")


def trim_blank(c: str | Column) -> Column:
    """Strip all leading and trailing whitespace (``trim`` only strips spaces)."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def product_tokens(c: str | Column) -> Column:
    """Exact name tokens of a free-text product list.

    Deletes the lookup's strip characters (including every space), then
    splits on commas, keeping empty tokens and repeats in order.
    """
    return F.split(F.translate(col_(c), LOOKUP_STRIP_CHARS, ""), ",", -1)


def loose_iso_date(c: str | Column) -> Column:
    """'YYYY-M-D' with one- or two-digit month and day, a real date, or NULL."""
    c = col_(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(c, "yyyy-M-d"))


def strict_iso_date(c: str | Column) -> Column:
    """Exactly 'YYYY-MM-DD' forming a real calendar date, or NULL."""
    c = col_(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def integer_text(c: str | Column) -> Column:
    """A base-10 integer text (surrounding blanks allowed) as a 64-bit value, or NULL."""
    c = col_(c)
    return F.when(c.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(c).try_cast("long"))


def number_text(c: str | Column) -> Column:
    """A decimal number text (optional sign, fraction, exponent) as double; NULL for others and those too large."""
    c = col_(c)
    number = c.try_cast("double")
    return F.when(c.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
                  & (F.abs(number) < F.lit(float("inf"))), number)


def uniform_key(seed: int | str | Column, purpose: str | Column, *cols: str | Column) -> Column:
    """A reproducible uniform number in [0, 1) for each row.

    Hashes the seed, a purpose tag and the row's identity with MD5 and keeps
    52 bits, so the value depends only on the row -- not on partitioning,
    task order or retries -- unlike ``rand(seed)``.
    """
    parts = [seed if isinstance(seed, Column) else F.lit(str(seed)), F.lit(purpose)] + [col_(c).cast("string") for c in cols]
    digest = F.md5(F.concat_ws("|", *[F.coalesce(p, F.lit("␀")) for p in parts]))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(float(2 ** 52))


def uniform_number(*cols: str | Column) -> Column:
    """Like ``uniform_key``, at a small part of its cost: for values that billions of rows need.

    Keeps 53 bits of a 64-bit hash of the columns, so the value again depends only on the row.
    """
    return F.shiftrightunsigned(F.xxhash64(*cols), 11).cast("double") / F.lit(float(2 ** 53))
