"""Column expressions: cleaning predicates, exact revenue, dates and labels.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation. Nothing depends on the session time
zone or on ANSI mode: parsing uses ``try_*`` forms and explicit guards.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import MONEY_TYPE, PRICE_TYPE, QUANTITY_TYPE


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- cleaning rules -------------------------------------------------------
# Each ``*_fails`` is true exactly when a row breaks that rule; nulls and NaN
# fail the number tests. A null invoice is not a cancellation.


def cancellation_fails(invoice: str | Column = "invoice") -> Column:
    """Invoice starts with upper-case ``C`` (case-sensitive, untrimmed)."""
    return F.coalesce(_col(invoice).startswith("C"), F.lit(False))


def quantity_fails(quantity: str | Column = "quantity") -> Column:
    return F.coalesce(_col(quantity) <= 0, F.lit(True))


def price_fails(price: str | Column = "price") -> Column:
    p = _col(price)
    # NaN compares greater than every number in Spark, so test it explicitly.
    return F.coalesce((p <= 0) | F.isnan(p), F.lit(True))


def description_fails(description: str | Column = "description") -> Column:
    return _col(description).isNull()


def passes_cancellation(invoice: str | Column = "invoice") -> Column:
    i = _col(invoice)
    return i.isNull() | ~i.startswith("C")


def passes_quantity(quantity: str | Column = "quantity") -> Column:
    return _col(quantity) > 0


def passes_price(price: str | Column = "price") -> Column:
    p = _col(price)
    return (p > 0) & ~F.isnan(p)


def passes_description(description: str | Column = "description") -> Column:
    return _col(description).isNotNull()


def is_kept() -> Column:
    """The cleaning predicate: a conjunction of simple tests, so that the
    quantity, price and description tests reach a Parquet scan as pushed
    filters."""
    return (
        passes_quantity()
        & passes_price()
        & passes_description()
        & passes_cancellation()
    )


def rule_failures() -> dict[str, Column]:
    """Rule name -> failing test, in reporting order."""
    return {
        "cancellation": cancellation_fails(),
        "quantity": quantity_fails(),
        "price": price_fails(),
        "description": description_fails(),
    }


# --- money ----------------------------------------------------------------


def price_decimal(price: str | Column = "price") -> Column:
    """The price at its shortest decimal form; null for null, NaN or infinite.

    A double-to-decimal cast goes through the shortest decimal text of the
    double, so ``0.1`` becomes exactly ``0.100000``.
    """
    return _col(price).try_cast(PRICE_TYPE)


def line_revenue(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """Quantity x price as decimal(38, 6), rounded once after an exact product.

    Null when either is null or NaN; an amount that the type cannot hold fails
    the job, naming both.
    """
    q, p = _col(quantity), _col(price)
    amount = (q.cast(QUANTITY_TYPE) * price_decimal(p)).try_cast(MONEY_TYPE)
    unheld = F.concat(F.lit("revenue out of range: "), q.cast("string"), F.lit(" x "), p.cast("string"))
    return F.when(q.isNotNull() & p.isNotNull() & ~F.isnan(p), F.coalesce(amount, F.raise_error(unheld)))


MICROS_PER_UNIT = 1_000_000


def revenue_micros(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """Exact line revenue in millionths of the currency unit, decimal(38, 0).

    Fast path on longs: the price in millionths times the quantity, with
    overflow detected by ``try_multiply``. A price with more than six decimal
    places and a product beyond a long fall back to decimal arithmetic. Null
    when quantity or price is null or NaN.
    """
    q, p = _col(quantity), _col(price)
    price_micros = F.rint(p * F.lit(float(MICROS_PER_UNIT)))
    # only then does the price have six decimal places at most
    whole = price_micros / F.lit(float(MICROS_PER_UNIT)) == p
    fast = F.when(whole & ~F.isnan(p), F.try_multiply(q, price_micros.try_cast("bigint")))
    exact = (line_revenue(q, p) * F.lit(MICROS_PER_UNIT)).cast("decimal(38,0)")
    return F.coalesce(fast.cast("decimal(38,0)"), exact)


def sum_micros(c: str | Column) -> Column:
    """Sum of revenue millionths as exact money, decimal(38, 6)."""
    return (F.sum(_col(c)) * F.lit(Decimal("0.000001"))).cast(MONEY_TYPE)


def sum_revenue(where: Column | None = None) -> Column:
    """Exact revenue of the rows in a group (only those where ``where`` holds)."""
    micros = revenue_micros()
    return sum_micros(micros if where is None else F.when(where, micros))


def money_sum(c: str | Column) -> Column:
    """Exact sum of decimal money, independent of partitioning."""
    return F.sum(_col(c)).cast(MONEY_TYPE)


def mean(total: str | Column, n: str | Column) -> Column:
    """Exact money over a count as a double; null for a count of 0."""
    return F.try_divide(as_double(total), _col(n).cast("double"))


def rounded_mean(total: str | Column, n: str | Column) -> Column:
    """Exact money, not negative, over a count, rounded once to two places,
    halves up; null for a count of 0."""
    micros = (_col(total) * F.lit(MICROS_PER_UNIT)).cast("decimal(38,0)")
    half_cents = _col(n).cast("decimal(18,0)") * F.lit(Decimal(5000))
    cents = F.floor(F.try_divide(micros + half_cents, F.lit(2) * half_cents))
    return (cents.cast("decimal(30,0)") * F.lit(Decimal("0.01"))).cast("decimal(32,2)")


def as_double(c: str | Column) -> Column:
    return _col(c).cast("double")


def round_half_up(c: str | Column, places: int = 2) -> Column:
    """Round an exact decimal half away from zero (2.675 -> 2.68)."""
    return F.round(_col(c), places)


# --- dates ----------------------------------------------------------------
# Delivered invoice dates come as ``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy H:mm``
# and are wall-clock times with no zone. They are assembled from their parts
# with ``try_make_timestamp_ntz``: no session zone is involved, a time inside
# a daylight-saving gap stays as written, and an impossible date is null.

ISO_DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
SLASH_DATE_PATTERN = r"\A\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}\z"


def is_iso_form(text: str | Column) -> Column:
    """Text matches ``yyyy-MM-dd HH:mm:ss``."""
    return _col(text).rlike(ISO_DATE_PATTERN)


def is_slash_form(text: str | Column) -> Column:
    """Text matches ``M/d/yyyy H:mm`` (one- or two-digit month, day, hour)."""
    return _col(text).rlike(SLASH_DATE_PATTERN)


def _int(c: Column) -> Column:
    # Only applied to text already known to be digits, so the cast cannot fail.
    return c.cast("int")


def _iso_parts(t: Column) -> list[Column]:
    return [F.substring(t, start, size) for start, size in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]


def _slash_parts(t: Column) -> list[Column]:
    """Year, month, day, hour, minute of ``M/d/yyyy H:mm`` text."""
    day_part = F.substring_index(t, " ", 1)
    time_part = F.substring_index(t, " ", -1)
    return [
        F.substring_index(day_part, "/", -1),
        F.substring_index(day_part, "/", 1),
        F.substring_index(F.substring_index(day_part, "/", 2), "/", -1),
        F.substring_index(time_part, ":", 1),
        F.substring_index(time_part, ":", -1),
    ]


def _unreadable(t: Column, on_error: str) -> Column:
    if on_error not in ("fail", "null"):
        raise ValueError("on_error must be 'fail' or 'null'")
    if on_error == "null":
        return F.lit(None)
    return F.when(
        t.isNotNull(), F.raise_error(F.concat(F.lit("unreadable invoice date: '"), t, F.lit("'")))
    )


def _parse(t: Column, on_error: str) -> Column:
    iso = F.try_make_timestamp_ntz(*[_int(p) for p in _iso_parts(t)])
    sy, smo, sd, sh, smi = (_int(p) for p in _slash_parts(t))
    slash = F.try_make_timestamp_ntz(sy, smo, sd, sh, smi, F.lit(0))
    bad = _unreadable(t, on_error)
    if on_error == "null":
        return F.when(is_iso_form(t), iso).when(is_slash_form(t), slash)
    return (
        F.when(is_iso_form(t), F.coalesce(iso, bad))
        .when(is_slash_form(t), F.coalesce(slash, bad))
        .otherwise(bad)
    )


def try_parse_invoice_time(text: str | Column = "invoice_date") -> Column:
    """Wall-clock ``timestamp_ntz`` of a date text, or null if unreadable."""
    return _parse(_col(text), "null")


def parse_invoice_time(text: str | Column = "invoice_date", on_error: str = "fail") -> Column:
    """Parse a date text; unreadable non-null text fails the job naming the
    value (``on_error="fail"``) or becomes null (``on_error="null"``)."""
    return _parse(_col(text), on_error)


def _calendar_ok(y: Column, mo: Column, d: Column, h: Column, mi: Column, sec: Column) -> Column:
    """True when the fields name a real calendar time. Range tests settle
    almost every line; only days 29 to 31 consult the calendar."""
    in_range = mo.between(1, 12) & h.between(0, 23) & mi.between(0, 59) & sec.between(0, 59)
    day_ok = F.when(d.between(1, 28), F.lit(True)).otherwise(
        F.try_make_timestamp_ntz(y, mo, d, F.lit(0), F.lit(0), F.lit(0)).isNotNull()
    )
    return in_range & day_ok


def _month(t: Column, on_error: str) -> Column:
    bad = _unreadable(t, on_error)
    y, mo, d, h, mi, sec = (_int(p) for p in _iso_parts(t))
    iso_month = F.when(_calendar_ok(y, mo, d, h, mi, sec), F.substring(t, 1, 7)).otherwise(bad)
    parts = _slash_parts(t)
    sy, smo, sd, sh, smi = (_int(p) for p in parts)
    slash_month = F.when(
        _calendar_ok(sy, smo, sd, sh, smi, F.lit(0)),
        F.concat(parts[0], F.lit("-"), F.lpad(parts[1], 2, "0")),
    ).otherwise(bad)
    return F.when(is_iso_form(t), iso_month).when(is_slash_form(t), slash_month).otherwise(bad)


def try_invoice_month_text(text: str | Column = "invoice_date") -> Column:
    """``yyyy-MM`` of a readable date text, or null. Same acceptance as
    ``try_parse_invoice_time``, built from the text without constructing a
    timestamp -- the per-line hot path of every monthly result."""
    return _month(_col(text), "null")


def month_of(ts: str | Column) -> Column:
    """Calendar month of a wall-clock timestamp as ``yyyy-MM``."""
    return F.date_format(_col(ts), "yyyy-MM")


def invoice_month(text: str | Column = "invoice_date", on_error: str = "fail") -> Column:
    """``yyyy-MM`` month of a date text; unreadable text fails the job
    (``on_error="fail"``) or gives null (``on_error="null"``)."""
    return _month(_col(text), on_error)


# --- labels ---------------------------------------------------------------


def customer_label(customer_id: str | Column = "customer_id") -> Column:
    """A customer number as plain decimal digits (``10012345``)."""
    return _col(customer_id).cast("bigint").cast("string")
