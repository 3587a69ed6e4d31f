"""Time functions. All are independent of the session time zone except where noted."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Quality gates compare creation times with this instant unless told otherwise.
DEFAULT_AS_OF = "2025-02-01T00:00:00Z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(c) -> Column:
    """Epoch seconds to an instant (TimestampType); null stays null."""
    return F.timestamp_seconds(_col(c))


def epoch_to_date(c) -> Column:
    """UTC calendar day of an epoch-seconds value, whatever the session zone."""
    return F.date_from_unix_date(F.floor(_col(c) / SECONDS_PER_DAY).cast("int"))


def month_start(date_col) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(date_col), "MM")


def parse_instant(text: str) -> datetime:
    """Parse an ISO-8601 instant such as 2025-02-01T00:00:00Z into an aware UTC datetime."""
    value = datetime.fromisoformat(text.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def instant_seconds(text: str) -> int:
    return int(parse_instant(text).timestamp())


def as_of_timestamp(as_of: str = DEFAULT_AS_OF) -> Column:
    """A fixed instant as a timestamp literal (built from epoch seconds, so zone-free)."""
    return F.timestamp_seconds(F.lit(instant_seconds(as_of)))


def snapshot_time(name_col) -> Column:
    """Instant encoded in a snapshot file name such as questions_2024-01-02T03-04-05.json (UTC)."""
    c = _col(name_col)
    pattern = r"(\d{4})-(\d{2})-(\d{2})T(\d{2})-(\d{2})-(\d{2})"
    part = [F.regexp_extract(c, pattern, i).cast("int") for i in range(1, 7)]
    return F.make_timestamp(part[0], part[1], part[2], part[3], part[4], part[5], F.lit("UTC"))


def to_utc_ntz(c) -> Column:
    """An instant as a zoneless timestamp holding its UTC wall-clock time."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(c).cast("timestamp_ntz"))
