"""UTC timestamp arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_MICROS = 3_600_000_000


def utc_timestamp(day: Column, hour: int) -> Column:
    """Return the timestamp ``hour`` hours after midnight UTC on ``day``."""
    return F.timestamp_micros(
        (F.unix_date(day).cast("long") * 24 + hour) * _HOUR_MICROS
    )


def utc_hour_start(timestamp: Column) -> Column:
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_HOUR_MICROS)))


def is_late(landed_at: Column, snapshot_date: Column) -> Column:
    """Return whether the UTC date of ``landed_at`` is after the snapshot date."""
    return landed_at >= utc_timestamp(snapshot_date, 24)
