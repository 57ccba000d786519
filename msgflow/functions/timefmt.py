"""ISO-8601 text for instants in a named zone, independent of the session zone.

The local wall time and the zone offset both come from ``from_utc_timestamp``, which
shifts the epoch value by the zone's offset at that instant.  The text is then put
together from integer arithmetic on that shifted value, so neither the session time
zone nor its daylight-saving gaps can change the result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "CET"

_MICROS_PER_DAY = 86_400_000_000


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def millis_instant(epoch_millis: int) -> Column:
    """A timestamp literal for an epoch-millisecond instant."""
    return F.timestamp_millis(F.lit(int(epoch_millis)).cast("long"))


def iso8601_zoned(ts, zone: str = DEFAULT_ZONE) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss.SSSXXX`` text of ``ts`` in ``zone``.

    Milliseconds are truncated (not rounded); a zero offset prints ``Z``; null gives
    null.  Offsets are printed as ``+hh:mm`` / ``-hh:mm``.
    """
    ts = _col(ts)
    utc = F.unix_micros(ts)
    local = F.unix_micros(F.from_utc_timestamp(ts, zone))
    offset_min = F.floor((local - utc) / F.lit(60_000_000)).cast("long")
    tod = F.pmod(local, F.lit(_MICROS_PER_DAY))
    days = ((local - tod) / F.lit(_MICROS_PER_DAY)).cast("int")
    day_text = F.date_from_unix_date(days).cast("string")
    abs_min = F.abs(offset_min)
    offset_text = F.when(offset_min == 0, F.lit("Z")).otherwise(
        F.format_string(
            "%s%02d:%02d",
            F.when(offset_min < 0, F.lit("-")).otherwise(F.lit("+")),
            (abs_min / 60).cast("int"),
            (abs_min % 60).cast("int"),
        )
    )
    text = F.format_string(
        "%sT%02d:%02d:%02d.%03d%s",
        day_text,
        (tod / F.lit(3_600_000_000)).cast("int"),
        ((tod / F.lit(60_000_000)) % 60).cast("int"),
        ((tod / F.lit(1_000_000)) % 60).cast("int"),
        ((tod / F.lit(1_000)) % 1000).cast("int"),
        offset_text,
    )
    return F.when(ts.isNotNull(), text)
