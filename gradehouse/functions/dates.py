"""UTC date parts of a timestamp, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradehouse.functions.text import joined

SECONDS_PER_DAY = 86_400


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp; midnight belongs to the new day."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_quarter(instant: Column) -> Column:
    """Return the UTC quarter of a timestamp as a label such as ``2024-Q3``."""
    date = utc_date(instant)
    return joined(F.year(date).cast("string"), "-Q", F.quarter(date).cast("string"))
