"""Per-key time zones.

Keys carry an IANA zone name whose midnight resets their daily figures. Names
that are null, empty, padded, misspelled or otherwise unknown fall back to UTC.
Validity is decided once per distinct zone string (a handful of values, however
many keys or records there are) and joined back, so no per-record Python runs.
"""

from __future__ import annotations

import zoneinfo

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FALLBACK_ZONE = "UTC"


def _known(name: object) -> bool:
    if not isinstance(name, str) or not name or name != name.strip():
        return False
    try:
        zoneinfo.ZoneInfo(name)
    except (zoneinfo.ZoneInfoNotFoundError, ValueError, IsADirectoryError, OSError):
        return False
    return True


@F.pandas_udf(T.BooleanType())
def is_iana_zone(names: pd.Series) -> pd.Series:
    """True for names of the IANA time zone database, as stored (no trimming)."""
    return names.map(_known).astype(bool)


def with_zone(profiles: DataFrame, zone_col: str = "zone", out: str = "zone_used") -> DataFrame:
    """Add ``out``: the profile's zone when it is a known IANA name, else UTC."""
    zones = (
        profiles.select(zone_col)
        .where(F.col(zone_col).isNotNull())
        .distinct()
        .withColumn("_kt_zone_ok", is_iana_zone(F.col(zone_col)))
    )
    return profiles.join(zones, on=zone_col, how="left").withColumn(
        out, F.when(F.coalesce(F.col("_kt_zone_ok"), F.lit(False)), F.col(zone_col)).otherwise(F.lit(FALLBACK_ZONE))
    ).drop("_kt_zone_ok")


def local_date(epoch_ms: str | Column, zone: str | Column) -> Column:
    """Calendar date of an epoch-millisecond instant in a zone; local midnight
    starts the new date."""
    ms = F.col(epoch_ms) if isinstance(epoch_ms, str) else epoch_ms
    z = F.col(zone) if isinstance(zone, str) else zone
    return F.to_date(F.from_utc_timestamp(F.timestamp_millis(ms), z))
