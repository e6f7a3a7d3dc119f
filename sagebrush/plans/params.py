"""Default job parameters.

Jobs that stamp load dates or compare against a cut-off take them as
arguments; these fixed defaults keep reruns of a job identical.
"""

import datetime as dt

#: Load date stamped into ``DateLoadedInDb``.
DEFAULT_LOADED_ON = dt.date(2024, 1, 1)
#: Load time of a ledger entry or a load-time stamp (UTC).
DEFAULT_LOADED_AT = "2024-01-01 12:00:00.250"
#: Arrival time separating files already loaded from new arrivals.
DEFAULT_CUTOFF = "2022-01-01 00:00:00"
#: Date a dictionary version is published on.
DEFAULT_RUN_DATE = dt.date(2024, 1, 1)


def utc_instant(text: str):
    """A timestamp column for ``text`` (``YYYY-MM-DD HH:MM:SS[.ffffff]``)
    read as UTC, whatever the session's time zone."""
    from pyspark.sql import functions as F
    moment = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    micros = (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
