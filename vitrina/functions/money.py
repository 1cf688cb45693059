"""Prices, discounts and ratings as shown on store cards.

Store texts such as '$ 1.234.567', '1.234,00', '-12%' or '4,5 (12)' are read with native
regex expressions; ANSI-safe ``try_cast`` turns unreadable or oversize values into null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Currency suffix of every displayed price.
CURRENCY = " COP"


def digits_value(c: Column) -> Column:
    """All ASCII digits of the text as a bigint; null without digits or beyond bigint."""
    only = F.regexp_replace(c, "[^0-9]", "")
    return F.when(only != "", only.try_cast("bigint"))


def price_value(c: Column) -> Column:
    """Numeric price of a display text: its digits, null when none or when they read 0."""
    v = digits_value(c)
    return F.when(v != 0, v)


def first_int(c: Column) -> Column:
    """First run of ASCII digits as an int, null when there is none."""
    run = F.regexp_extract(c, "[0-9]+", 0)
    return F.when(run != "", run.try_cast("int"))


def display_price(n: Column, prefix: str = "", when_null: str | None = None) -> Column:
    """1234567 -> prefix + '1.234.567 COP'; ``when_null`` is the store's no-price text."""
    grouped = F.translate(F.format_number(n, 0), ",", ".")
    shown = F.concat(F.lit(prefix), grouped, F.lit(CURRENCY))
    return F.when(n.isNull(), F.lit(when_null)).otherwise(shown)


def implied_discount(price: Column, promo: Column) -> Column:
    """Whole percent 100 - promo*100/price, rounded half to even."""
    return F.bround(F.lit(100.0) - promo * F.lit(100) / price, 0).cast("int")


def promo_from_badge(price: Column, pct: Column) -> Column:
    """Promotion estimated from a percent badge, rounded half to even to whole thousands."""
    est = price * (F.lit(1.0) - pct / F.lit(100.0)) / F.lit(1000.0)
    return (F.bround(est, 0) * 1000).cast("bigint")


def rating_value(c: Column) -> Column:
    """First 'd.d' or 'd,d' in the text as a double, kept only within (0, 5]."""
    m = F.regexp_extract(c, "([0-9][.,][0-9])", 1)
    r = F.when(m != "", F.translate(m, ",", ".").try_cast("double"))
    return F.when((r > 0) & (r <= 5), r)
