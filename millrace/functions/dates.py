"""Calendar arithmetic on dates and ``timestamp_ntz`` values.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert ``timestamp_ntz`` through
the session time zone, which shifts times that fall in a daylight saving gap. These helpers avoid
that conversion, so results do not depend on the session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, as_column
from millrace.functions.numbers import floor_divide

_MONTHS_PER_UNIT = {"year": 12, "quarter": 3, "month": 1}
_MICROSECONDS_PER_UNIT = {
    "hour": 3_600_000_000,
    "minute": 60_000_000,
    "second": 1_000_000,
    "millisecond": 1_000,
    "microsecond": 1,
}
GRAINS = (*_MONTHS_PER_UNIT, "week", "day")
UNITS = (*GRAINS, *_MICROSECONDS_PER_UNIT)

_MICROSECOND = timedelta(microseconds=1)
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"


def timestamp_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal; a date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def months_before(day: date, months: int) -> date:
    """Return the first day of the month that is ``months`` months before ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, 1)


def epoch_microseconds(ts: ColumnOrName) -> Column:
    """Return wall-clock microseconds since 1970-01-01 00:00."""
    elapsed = as_column(ts).cast("timestamp_ntz") - timestamp_literal(date(1970, 1, 1))
    return F.call_function("div", elapsed, F.lit(_MICROSECOND))


def period_start(ts: ColumnOrName, grain: str, week_starts: str = "Mon") -> Column:
    """Return the first date of the day, week, month, quarter or year containing ``ts``."""
    _validate_unit(grain, GRAINS)
    day = as_column(ts).cast("date")
    if grain == "week":
        return F.next_day(F.date_sub(day, 7), week_starts)
    return day if grain == "day" else F.trunc(day, grain)


def period_end(ts: ColumnOrName, grain: str, week_starts: str = "Mon") -> Column:
    """Return the last date of the day, week, month, quarter or year containing ``ts``."""
    start = period_start(ts, grain, week_starts)
    if grain in _MONTHS_PER_UNIT:
        return F.last_day(F.add_months(start, _MONTHS_PER_UNIT[grain] - 1))
    return F.date_add(start, 6) if grain == "week" else start


def truncate(ts: ColumnOrName, unit: str) -> Column:
    """Truncate a timestamp to ``unit``, returning ``timestamp_ntz``."""
    _validate_unit(unit, UNITS)
    if unit in GRAINS:
        return period_start(ts, unit).cast("timestamp_ntz")
    remainder = F.pmod(epoch_microseconds(ts), F.lit(_MICROSECONDS_PER_UNIT[unit]))
    return as_column(ts).cast("timestamp_ntz") - F.lit(_MICROSECOND) * remainder


def date_add(ts: ColumnOrName, amount: Column | int, unit: str) -> Column:
    """Add ``amount`` units to ``ts``. 31 January plus one month clamps to the end of February."""
    _validate_unit(unit, UNITS)
    return F.timestamp_add(unit, F.lit(amount), as_column(ts).cast("timestamp_ntz"))


def date_diff(start: ColumnOrName, end: ColumnOrName, unit: str) -> Column:
    """Count ``unit`` boundaries crossed from ``start`` to ``end``, like a warehouse ``DATEDIFF``.

    23:59 to 00:01 counts as 1 in both days and hours. Weeks start on Sunday.
    """
    _validate_unit(unit, UNITS)
    return (_unit_ordinal(end, unit) - _unit_ordinal(start, unit)).cast("bigint")


def month_key(ts: ColumnOrName) -> Column:
    """Return the month as a yyyyMM integer key."""
    return F.year(ts) * 100 + F.month(ts)


def day_key(ts: ColumnOrName) -> Column:
    """Return the date as a yyyyMMdd integer key."""
    return month_key(ts) * 100 + F.dayofmonth(ts)


def format_seconds(ts: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss."""
    return F.substring_index(as_column(ts).cast("timestamp_ntz").cast("string"), ".", 1)


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-ddTHH:mm:ss timestamp; null for other formats or invalid values."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date(text: ColumnOrName, pattern: str) -> Column:
    """Parse a date using ``pattern``, such as dd-MM-yyyy; null if the date is invalid."""
    parsed_date = F.try_to_date(as_column(text), pattern)
    return F.when(
        F.year(parsed_date).between(date.min.year, date.max.year), parsed_date
    )


def _unit_ordinal(ts: ColumnOrName, unit: str) -> Column:
    """Map ``ts`` to an ordinal that increases by one at each ``unit`` boundary."""
    if unit in _MONTHS_PER_UNIT:
        return floor_divide(F.year(ts) * 12 + F.month(ts) - 1, _MONTHS_PER_UNIT[unit])
    if unit in _MICROSECONDS_PER_UNIT:
        return floor_divide(epoch_microseconds(ts), _MICROSECONDS_PER_UNIT[unit])
    days = F.unix_date(period_start(ts, unit, week_starts="Sun"))
    return floor_divide(days, 7) if unit == "week" else days


def _validate_unit(unit: str, allowed: tuple[str, ...]) -> None:
    if unit not in allowed:
        raise ValueError(f"{unit!r} is not one of {', '.join(allowed)}")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add("MICROSECOND", micros, F.expr("TIMESTAMP_NTZ'1970-01-01'"))
