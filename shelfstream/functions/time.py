"""Moments given by callers, read the same way whatever the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_instant(at: str | int | dt.datetime) -> Column:
    """A timestamp literal for `at`: epoch milliseconds, a datetime, or an ISO string.

    Strings and datetimes without a zone are taken as UTC.
    """
    if isinstance(at, int):
        ms = at
    else:
        moment = dt.datetime.fromisoformat(at) if isinstance(at, str) else at
        if moment.tzinfo is None:
            moment = moment.replace(tzinfo=dt.timezone.utc)
        ms = round(moment.timestamp() * 1000)
    return F.timestamp_millis(F.lit(ms))
