"""Time as document text, the run clock, and producer time text read as instants.

Document times look like ``2021-06-25T16:16:01.12Z[GMT]``: the instant cut toward the past
to milliseconds, date and time of day in UTC, the milliseconds without trailing zeros
(no dot when they are zero), then ``Z[GMT]``. The text is built from epoch integers, so
it does not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MICROS_PER_DAY = 86_400_000_000


def _idiv(x: Column, d: int) -> Column:
    """Floor division of a whole number by a positive constant, as a long.

    ``x - pmod(x, d)`` is an exact multiple of ``d``, so the integral division is exact
    and rounds toward the past for negative values too.
    """
    return F.call_function("div", (x - F.pmod(x, F.lit(d))).cast("long"), F.lit(d).cast("long"))


def epoch_micros(col: Column, data_type: DataType) -> Column:
    """Microseconds since the epoch of a timestamp, a timestamp without zone read as UTC,
    or a date taken at midnight UTC."""
    if isinstance(data_type, TimestampType):
        return F.unix_micros(col)
    if isinstance(data_type, TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), col)
    if isinstance(data_type, DateType):
        return F.unix_date(col).cast("long") * F.lit(_MICROS_PER_DAY)
    raise TypeError(f"not a time type: {data_type}")


def gmt_text_from_micros(micros: Column) -> Column:
    """Document time text of an instant given as epoch microseconds."""
    millis = _idiv(micros, 1000)
    secs = _idiv(millis, 1000)
    frac = F.pmod(millis, F.lit(1000))
    days = _idiv(secs, 86400)
    sod = F.pmod(secs, F.lit(86400))
    clock = F.format_string(
        "%02d:%02d:%02d",
        _idiv(sod, 3600),
        F.pmod(_idiv(sod, 60), F.lit(60)),
        F.pmod(sod, F.lit(60)),
    )
    frac_text = F.when(frac == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.regexp_replace(F.lpad(frac.cast("string"), 3, "0"), "0+$", ""))
    )
    text = F.concat(
        F.date_from_unix_date(days.cast("int")).cast("string"),
        F.lit("T"),
        clock,
        frac_text,
        F.lit("Z[GMT]"),
    )
    return F.when(micros.isNotNull(), text)


def iso_gmt_text(col: Column, data_type: DataType = TimestampType()) -> Column:
    """Document time text of a timestamp, a zone-less timestamp (as UTC) or a date."""
    return gmt_text_from_micros(epoch_micros(col, data_type))


def to_epoch_micros(clock: dt.datetime | str) -> int:
    """Epoch microseconds of a clock value; naive datetimes and text are read as UTC."""
    if isinstance(clock, str):
        clock = dt.datetime.fromisoformat(clock.replace("Z", "+00:00"))
    if clock.tzinfo is None:
        clock = clock.replace(tzinfo=dt.timezone.utc)
    delta = clock - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def read_clock() -> dt.datetime:
    """The wall clock, read once on the driver when a run starts."""
    return dt.datetime.now(dt.timezone.utc)


def clock_column(clock: dt.datetime | str | None) -> Column:
    """The run clock as a timestamp column.

    A given clock is a literal, identical on every row and in every action. Without one,
    ``current_timestamp()`` is evaluated once per query, i.e. once per micro-batch on a
    stream, so all rows of a batch share it.
    """
    if clock is None:
        return F.current_timestamp()
    return F.timestamp_micros(F.lit(to_epoch_micros(clock)))


def processing_time(clock: dt.datetime | str | None) -> Column:
    """The run clock as document time text."""
    if clock is None:
        return iso_gmt_text(F.current_timestamp())
    return gmt_text_from_micros(F.lit(to_epoch_micros(clock)))


# Zone abbreviations the producers write, with their fixed UTC offsets in minutes.
ZONE_OFFSETS_MINUTES = {"IST": 330, "UTC": 0, "GMT": 0, "PST": -480, "CET": 60}

# English day and month abbreviations, in calendar order (Sunday first, as dayofweek counts).
DAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")
MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

_PRODUCER_FORM = (
    r"\A(" + "|".join(DAY_NAMES) + r") (" + "|".join(MONTH_NAMES) + r") ([0-9]{2}) "
    r"([0-9]{2}):([0-9]{2}):([0-9]{2}) (" + "|".join(ZONE_OFFSETS_MINUTES) + r") ([0-9]{4})\z"
)
_ISO_FORM = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})Z\z"


def _map_lookup(mapping: dict, key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.element_at(F.create_map(*pairs), key)


def created_at_instant(text: Column) -> Column:
    """Producer time text as an instant, or null.

    Two forms are read: ``Www Mmm dd HH:mm:ss ZZZ yyyy`` with the zones of
    ``ZONE_OFFSETS_MINUTES``, and ``yyyy-MM-ddTHH:mm:ssZ`` in UTC. Matching is exact and
    case-sensitive; an impossible date, an unknown zone or a day name that contradicts the
    date gives null.
    """
    months = {m: i + 1 for i, m in enumerate(MONTH_NAMES)}
    days = {d: i + 1 for i, d in enumerate(DAY_NAMES)}

    def p(i: int) -> Column:
        return F.regexp_extract(text, _PRODUCER_FORM, i)

    def q(i: int) -> Column:
        return F.regexp_extract(text, _ISO_FORM, i)

    is_p = text.rlike(_PRODUCER_FORM)
    is_q = text.rlike(_ISO_FORM)
    year = F.when(is_p, p(8)).when(is_q, q(1)).cast("int")
    month = F.when(is_p, _map_lookup(months, p(2))).when(is_q, q(2).cast("int"))
    day = F.when(is_p, p(3)).when(is_q, q(3)).cast("int")
    hour = F.when(is_p, p(4)).when(is_q, q(4)).cast("int")
    minute = F.when(is_p, p(5)).when(is_q, q(5)).cast("int")
    second = F.when(is_p, p(6)).when(is_q, q(6)).cast("int")
    offset_min = F.when(is_p, _map_lookup(ZONE_OFFSETS_MINUTES, p(7))).when(is_q, F.lit(0))
    ok_clock = (hour < 24) & (minute < 60) & (second < 60)
    local = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    day_ok = F.when(is_p, _map_lookup(days, p(1)) == F.dayofweek(local)).otherwise(F.lit(True))
    micros = epoch_micros(local, TimestampNTZType()) - offset_min.cast("long") * F.lit(60_000_000)
    return F.when(ok_clock & local.isNotNull() & day_ok, F.timestamp_micros(micros))


def format_gmt(clock: dt.datetime | str) -> str:
    """Document time text of a clock value, computed on the driver."""
    micros = to_epoch_micros(clock)
    millis = micros // 1000
    stamp = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=millis)
    frac = millis % 1000
    text = stamp.strftime("%Y-%m-%dT%H:%M:%S")
    return text + (("." + f"{frac:03d}".rstrip("0")) if frac else "") + "Z[GMT]"
