"""Typed parsing, cleaning and measure expressions.

Money is exact decimal arithmetic end to end: texts are parsed straight into
decimals (halves round away from zero), sums stay decimal, and only means are
turned into doubles, as an exact sum divided by a count. Day counts come from
the day field of a zone-free interval, so no time zone or daylight-saving shift
can move them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money columns are numeric(10,2): two decimals, below 10^8 in magnitude.
MONEY = "decimal(10,2)"
# Physical measures keep their fraction; 18 digits with 6 decimals.
MEASURE = "decimal(18,6)"
# Wide exact type used to add two money texts before rounding once.
EXACT = "decimal(28,18)"

# Spend thresholds of the customer value segments, in currency units.
HIGH_VALUE_OVER = 500
MEDIUM_VALUE_OVER = 100


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other blanks stay."""
    return F.btrim(_col(c), F.lit(" "))


def clean_city(c: Column | str) -> Column:
    """City text: spaces trimmed, then lower-cased (accents and their form kept)."""
    return F.lower(trim_spaces(c))


def clean_state(c: Column | str) -> Column:
    """State text: spaces trimmed, then upper-cased."""
    return F.upper(trim_spaces(c))


# A date, or a date and a time to the second.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def parse_timestamp(c: Column | str) -> Column:
    """Text to a timestamp without time zone, spaces around it ignored; malformed text fails the job (ANSI).

    A plain cast would also take a bare year, fractions and zones. Text of any other
    form than ``TIMESTAMP_TEXT`` is marked, so that the cast fails and names it.
    """
    text = trim_spaces(c)
    return F.when(text.rlike(TIMESTAMP_TEXT), text).otherwise(F.concat(F.lit("malformed: "), text)).cast("timestamp_ntz")


def parse_int(c: Column | str) -> Column:
    """Text to a 32-bit integer; malformed text fails the job (ANSI)."""
    return _col(c).cast("int")


def parse_money(c: Column | str) -> Column:
    """Text to numeric(10,2), halves away from zero; overflow fails the job."""
    return _col(c).cast(MONEY)


def parse_decimal(c: Column | str) -> Column:
    """Text to an exact decimal keeping up to six fractional digits."""
    return _col(c).cast(MEASURE)


def line_total(price_text: Column | str, freight_text: Column | str) -> Column:
    """Price plus freight from the unrounded texts, rounded once to two places."""
    return (_col(price_text).cast(EXACT) + _col(freight_text).cast(EXACT)).cast(MONEY)


def exact_mean(total: Column, count: Column) -> Column:
    """Exact sum divided by a count, as a double; NULL when the count is 0."""
    return F.try_divide(total.cast("double"), count)


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from start to end, truncated toward zero."""
    return F.extract(F.lit("DAY"), _col(end) - _col(start))


def delivery_days(purchased: Column | str, delivered: Column | str) -> Column:
    """Days from purchase to delivery; NULL when there is no delivery time."""
    return F.when(_col(delivered).isNotNull(), whole_days_between(purchased, delivered)).cast("int")


def is_late_delivery(delivered: Column | str, estimated: Column | str) -> Column:
    """Delivered strictly after the estimate; false when either time is missing."""
    return F.coalesce(_col(delivered) > _col(estimated), F.lit(False))


def month_label(ts: Column | str) -> Column:
    """'yyyy-MM' label of a zone-free timestamp's calendar month."""
    return F.date_format(_col(ts).cast("date"), "yyyy-MM")


def week_start(ts: Column | str) -> Column:
    """Date of the Monday on or before the timestamp's calendar date."""
    return F.trunc(_col(ts).cast("date"), "week")


def spend_segment(total_spent: Column | str) -> Column:
    """Customer value segment: above 500 high, above 100 medium, else low (NULL is low)."""
    spent = F.coalesce(_col(total_spent), F.lit(0))
    return (
        F.when(spent > HIGH_VALUE_OVER, F.lit("high_value"))
        .when(spent > MEDIUM_VALUE_OVER, F.lit("medium_value"))
        .otherwise(F.lit("low_value"))
    )


def rounded_pct(part: Column, whole: Column) -> Column:
    """100 x part / whole rounded to 2 places, halves away from zero, as decimal(5,2).

    Computed in integers, so no intermediate rounding can move a tie: for
    non-negative counts, round(100 * p / n, 2) = floor((20000 * p + n) / (2 * n)) / 100.
    """
    numerator = part.cast("long") * F.lit(20000) + whole.cast("long")
    denominator = whole.cast("long") * F.lit(2)
    # Exact floor division: the remainder is subtracted first, so the quotient is whole.
    hundredths = (numerator - F.pmod(numerator, denominator)) / denominator
    return F.when(whole > 0, (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)"))


def cents_to_units(cents: Column | str) -> Column:
    """An amount in cents as currency units, rounded to two places, halves away from zero."""
    return F.round(_col(cents).cast("decimal(28,8)") / F.lit(100), 2).cast("decimal(20,2)")
