"""Convert R ``POSIXlt`` times, the lists of calendar fields returned by ``strptime``, to epoch seconds."""

import math
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta, timezone, tzinfo
from zoneinfo import ZoneInfo

import numpy as np

# POSIXlt field names. Years count from 1900, months from 0, and the UTC offset is in seconds.
_FIELDS = ("year", "mon", "mday", "hour", "min", "sec", "isdst", "gmtoff")


def to_epoch_seconds(
    fields: Mapping[str, np.ndarray], zone_name: str | None
) -> np.ndarray:
    """Convert calendar fields to epoch seconds, with NaN for missing times.

    Each time uses its own UTC offset if known, falling back to ``zone_name`` and then to UTC.
    Raises ``LookupError`` or ``ValueError`` for an unknown time zone or mismatched field lengths.
    """
    default_tz = ZoneInfo(zone_name) if zone_name else UTC
    columns = np.broadcast_arrays(*(fields.get(name, [np.nan]) for name in _FIELDS))
    return np.array(
        [
            _row_to_epoch_seconds(row, default_tz)
            for row in np.column_stack(columns).tolist()
        ],
        float,
    )


def _row_to_epoch_seconds(row: list[float], default_tz: tzinfo) -> float:
    year, month, day, hour, minute, second, is_dst, utc_offset = row
    if not math.isfinite(year + month + day + hour + minute + second):
        return math.nan
    year_carry, month_index = divmod(int(month), 12)
    month_start = datetime(1900 + int(year) + year_carry, month_index + 1, 1)
    local_time = month_start + timedelta(
        days=day - 1, hours=hour, minutes=minute, seconds=second
    )
    # R may store 0 for an unknown offset.
    tz = timezone(timedelta(seconds=utc_offset)) if abs(utc_offset) > 0 else default_tz
    return local_time.replace(tzinfo=tz, fold=int(is_dst == 0)).timestamp()
