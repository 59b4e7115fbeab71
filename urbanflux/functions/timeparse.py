"""Parsing the time texts of the three feeds into UTC timestamps.

All three are guarded by a regular expression, so a bad text becomes null
instead of failing the task (ANSI mode is on) and no lenient parser can
accept something the format does not allow. The weather and bike formats
are then cast, which takes a fraction of the time of parsing by a pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 date-time: date, T or space, HH:MM, optional :SS (with optional fraction), optional Z or +HH:MM/-HH:MM.
ISO_DATETIME = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$"

# Weather observation time: YYYY-MM-DDTHH:MM:SS, or a space instead of T.
WEATHER_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$"

# Bike snapshot time: YYYY-MM-DDTHH-MM-SSZ, or with colons.
BIKE_DATETIME = r"^\d{4}-\d{2}-\d{2}T(\d{2}-\d{2}-\d{2}|\d{2}:\d{2}:\d{2})Z$"


def parse_iso_utc(text: Column) -> Column:
    """ISO 8601 text to a UTC timestamp truncated to whole seconds; null when unreadable.

    No offset means UTC. ``2024-01-01T00:30:00+02:00`` gives 2023-12-31 22:30:00.
    The regular expression admits only the allowed shapes; one optional-section
    pattern then parses all of them, without the fraction, which may have any length.
    """
    t = F.trim(text)
    whole = F.regexp_replace(F.regexp_replace(t, r"^(\d{4}-\d{2}-\d{2}) ", "$1T"), r"\.\d+", "")
    return F.when(t.rlike(ISO_DATETIME), F.try_to_timestamp(whole, F.lit("yyyy-MM-dd'T'HH:mm[:ss][XXX]")))


def parse_weather_time(text: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` (or with a space) read as UTC; any other text gives null."""
    return F.when(text.rlike(WEATHER_DATETIME), text.try_cast("timestamp"))


def parse_bike_time(text: Column) -> Column:
    """Snapshot time ``YYYY-MM-DDTHH-MM-SSZ`` or ``YYYY-MM-DDTHH:MM:SSZ`` as UTC; else null."""
    canonical = F.concat(F.substr(text, F.lit(1), F.lit(10)), F.lit(" "), F.substr(text, F.lit(12), F.lit(2)), F.lit(":"),
                         F.substr(text, F.lit(15), F.lit(2)), F.lit(":"), F.substr(text, F.lit(18), F.lit(2)))
    return F.when(text.rlike(BIKE_DATETIME), canonical.try_cast("timestamp"))
