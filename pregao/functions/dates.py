"""Date parsing that chooses the format per row.

Raw dates arrive as yyyyMMdd, yyyy-MM-dd or yyyy-MM-ddTHH:mm:ss[.fraction]
in the same column; anything else is not a date. Fractions beyond
microseconds are cut. Impossible calendar dates
give NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_DATE = r"\d{8}"
ISO_DATE = r"\d{4}-\d{2}-\d{2}"
ISO_TIME = r"T\d{2}:\d{2}:[0-5]\d(\.\d+)?"
ACCEPTED = rf"^({COMPACT_DATE}|{ISO_DATE}({ISO_TIME})?)\z"


def parse_flexible_timestamp(c: Column) -> Column:
    """Parse one of the three accepted forms into timestamp_ntz; dates give midnight.

    One pattern checks the form and a cast reads it.
    """
    iso = F.when(F.length(c) == 8, F.concat_ws("-", F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2))).otherwise(c)
    return F.when(c.rlike(ACCEPTED), iso.try_cast("timestamp_ntz"))


def bounded_date(ts: Column, first_year: int = 2000, last_year: int = 2100) -> Column:
    """Date part of a timestamp when its year lies in [first_year, last_year], else NULL."""
    return F.when(F.year(ts).between(first_year, last_year), F.to_date(ts))


def wall_time(ts) -> Column:
    """A timestamp_ntz literal with the given wall-clock time, whatever the session time zone."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")
