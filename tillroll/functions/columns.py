"""Scalar column expressions: names, calendar labels, bands and durations.

Calendar values are computed from the wall-clock fields of TIMESTAMP_NTZ
columns (year, month, day of week), never through a zoned timestamp, so the
session time zone and daylight-saving shifts cannot move a label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names in the order of Spark's dayofweek (1 = Sunday).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

# Title-length band labels, shortest first; the last band takes everything else.
TITLE_BANDS = ("very short", "short", "medium", "long", "very long")
DEFAULT_TITLE_BOUNDS = (10, 30, 60, 100)

# Track-length bands by whole seconds: (first second, last second, label).
DURATION_BANDS = (
    (0, 59, "Less than 1 minute"),
    (60, 119, "Between 1 and 2 minutes"),
    (120, 179, "Between 2 and 3 minutes"),
    (180, 239, "Between 3 and 4 minutes"),
    (240, 299, "Between 4 and 5 minutes"),
)
OVERFLOW_DURATION_BAND = "Over 5 minutes"


def display_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name, one space, last name; a NULL part reads as empty text."""
    return F.concat(F.coalesce(F.col(first) if isinstance(first, str) else first, F.lit("")),
                    F.lit(" "),
                    F.coalesce(F.col(last) if isinstance(last, str) else last, F.lit("")))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_label(ts: str | Column) -> Column:
    """``YYYY-MM`` of a timestamp's wall-clock date."""
    t = _col(ts)
    return F.format_string("%04d-%02d", F.year(t), F.month(t))


def year_label(ts: str | Column) -> Column:
    """Four-digit year of a timestamp's wall-clock date."""
    return F.format_string("%04d", F.year(_col(ts)))


def month_start(ts: str | Column) -> Column:
    """First day of the timestamp's month at 00:00:00, as TIMESTAMP_NTZ."""
    return F.trunc(F.to_date(_col(ts)), "MM").cast("timestamp_ntz")


def weekday_label(ts: str | Column) -> Column:
    """English weekday name padded on the right to 9 characters."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.rpad(F.element_at(names, F.dayofweek(F.to_date(_col(ts)))), 9, " ")


def year_start(year: int) -> Column:
    """Midnight of 1 January of ``year`` as a TIMESTAMP_NTZ literal."""
    return F.lit("%04d-01-01 00:00:00" % year).cast("timestamp_ntz")


def day_start(day: str) -> Column:
    """Midnight of an ISO day ``YYYY-MM-DD`` as a TIMESTAMP_NTZ literal."""
    return F.lit(day + " 00:00:00").cast("timestamp_ntz")


def line_revenue(price: str | Column = "unit_price", quantity: str | Column = "quantity") -> Column:
    """Unit price times quantity, exact: decimal(21,2) for money times int."""
    return _col(price) * _col(quantity)


def whole_seconds(ms: str | Column = "milliseconds") -> Column:
    """Milliseconds to seconds with the fraction dropped toward zero."""
    m = _col(ms).cast("bigint")
    # The remainder takes the dividend's sign, so subtracting it truncates toward zero.
    return ((m - m % F.lit(1000)) / F.lit(1000)).cast("bigint")


def duration_band(seconds: str | Column) -> Column:
    """One-minute band label of a whole-second length; NULL and negatives overflow."""
    s = _col(seconds)
    expr = None
    for low, high, label in DURATION_BANDS:
        cond = s.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OVERFLOW_DURATION_BAND))


def title_band(length: str | Column, bounds: Sequence[int] = DEFAULT_TITLE_BOUNDS) -> Column:
    """Title-length band: at most bounds[0] 'very short', ... ; NULL is the last band."""
    if len(bounds) != len(TITLE_BANDS) - 1:
        raise ValueError("need %d bounds" % (len(TITLE_BANDS) - 1))
    n = _col(length)
    expr = None
    for bound, label in zip(bounds, TITLE_BANDS):
        expr = F.when(n <= bound, F.lit(label)) if expr is None else expr.when(n <= bound, F.lit(label))
    return expr.otherwise(F.lit(TITLE_BANDS[-1]))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Exact microseconds from ``start`` to ``end`` (TIMESTAMP_NTZ), as bigint."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def interval_json(micros: str | Column) -> Column:
    """A duration in microseconds as JSON text of days, hours, minutes and seconds.

    Fields come in that order, each below its unit's size except days, zero
    fields omitted; seconds carry a fraction only when there is one.  A zero
    duration is ``{}``.  A negative duration negates every field.
    """
    m = _col(micros)
    sign = F.when(m < 0, F.lit("-")).otherwise(F.lit(""))
    a = F.abs(m)
    days = F.floor(a / F.lit(86_400_000_000)).cast("bigint")
    hours = F.floor((a % F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("bigint")
    minutes = F.floor((a % F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("bigint")
    sec_micros = a % F.lit(60_000_000)
    whole_sec = F.floor(sec_micros / F.lit(1_000_000)).cast("bigint")
    frac = sec_micros % F.lit(1_000_000)
    sec_text = F.when(frac == 0, whole_sec.cast("string")).otherwise(
        F.regexp_replace(F.format_string("%d.%06d", whole_sec, frac), "0+$", ""))

    def field(name: str, value: Column, text: Column | None = None) -> Column:
        return F.when(value != 0, F.concat(F.lit('"%s":' % name), sign, text if text is not None
                                           else value.cast("string")))

    body = F.concat_ws(",", field("days", days), field("hours", hours),
                       field("minutes", minutes), field("seconds", sec_micros, sec_text))
    return F.when(m.isNotNull(), F.concat(F.lit("{"), body, F.lit("}")))
