"""ISO-8601 text <-> timestamp, strict about shape, always in UTC.

Accepted text: ``YYYY-MM-DD``, ``T`` or a space, ``hh:mm:ss``, an optional
fraction of up to six digits, and an optional ``Z`` or ``+hh:mm``/``-hh:mm``
offset. Offset-less text is read as UTC. Anything else, or an impossible
calendar date, parses to null rather than failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:[0-9]{2})?\z"

_CANONICAL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def iso_offset(text: Column) -> Column:
    """The offset part of well-formed ISO text: '' when absent."""
    return F.regexp_extract(text, ISO_PATTERN, 5)


def parse_iso(text: Column) -> Column:
    """ISO-8601 text -> UTC timestamp (microseconds kept), null when invalid."""
    date_part = F.regexp_extract(text, ISO_PATTERN, 1)
    time_part = F.regexp_extract(text, ISO_PATTERN, 2)
    fraction = F.rpad(F.regexp_extract(text, ISO_PATTERN, 4), 6, "0")
    offset = iso_offset(text)
    offset = F.when((offset == "") | (offset == "Z"), F.lit("+00:00")).otherwise(offset)
    canonical = F.concat(date_part, F.lit("T"), time_part, F.lit("."), fraction, offset)
    return F.when(
        text.rlike(ISO_PATTERN),
        F.try_to_timestamp(canonical, F.lit(_CANONICAL_FORMAT)),
    )


def iso_utc_micros(ts: Column) -> Column:
    """Timestamp -> ``2026-06-12T13:09:00.000288+00:00`` (always six fraction
    digits). Requires the session time zone to be UTC."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")


def iso_utc_short(ts: Column) -> Column:
    """Like :func:`iso_utc_micros` but omits a zero fraction
    (``2026-06-16T00:00:00+00:00``), the common ISO rendering of load times."""
    whole = F.unix_micros(ts) % F.lit(1_000_000) == 0
    return F.when(whole, F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ssxxx")).otherwise(iso_utc_micros(ts))


def display_text(ts: Column) -> Column:
    """Timestamp shown to the second, fraction cut: ``2026-06-17 01:59:59``;
    ``N/A`` when there is none."""
    return F.coalesce(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.lit("N/A"))
