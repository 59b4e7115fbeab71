"""Fixed parameters shared by the jobs.

Every value here is a default; the operators take them as arguments so a
deployment can change them without touching code.
"""

from __future__ import annotations

# City centres used to place points, in tie-break order: (name, latitude, longitude).
CITY_CENTRES: tuple[tuple[str, float, float], ...] = (
    ("paris", 48.8566, 2.3522),
    ("lyon", 45.7640, 4.8357),
    ("marseille", 43.2965, 5.3698),
    ("toulouse", 43.6047, 1.4442),
    ("bordeaux", 44.8378, -0.5792),
    ("lille", 50.6292, 3.0573),
)

# Coordinates used when drawing city markers on a map (slightly offset from the centres).
MAP_COORDINATES: dict[str, tuple[float, float]] = {
    "paris": (48.853, 2.349),
    "lyon": (45.748, 4.847),
    "marseille": (43.296, 5.381),
    "toulouse": (43.605, 1.444),
    "bordeaux": (44.837, -0.580),
    "lille": (50.629, 3.057),
}

# Radius of the earth in km for haversine distances, and the match radius around a centre.
EARTH_RADIUS_KM = 6371.0
CITY_RADIUS_KM = 30.0

# Tracked pollutants, in matching and tie-break order.
POLLUTANTS: tuple[str, ...] = ("pm25", "pm10", "no2", "o3", "co")

# Daily-mean limits that define a pollution episode (strictly above); o3 and co never trigger one.
EPISODE_LIMITS: dict[str, float] = {"pm25": 15.0, "pm10": 45.0, "no2": 25.0}

# Limits used for the air-quality index percentages.
INDEX_LIMITS: dict[str, float] = {"pm25": 15.0, "pm10": 45.0, "no2": 25.0, "o3": 100.0, "co": 4000.0}

# Display labels of the pollutants.
POLLUTANT_LABELS: dict[str, str] = {"pm25": "PM2.5", "pm10": "PM10", "no2": "NO2", "o3": "O3", "co": "CO"}

# Plausible range of an air reading, ends included.
AIR_VALUE_MIN = 0.0
AIR_VALUE_MAX = 1000.0

# Bike station fullness thresholds: nearly empty below, nearly full above.
BIKE_EMPTY_BELOW = 0.10
BIKE_FULL_ABOVE = 0.90

# Extreme weather day thresholds (over all stations of a day).
FROST_BELOW_C = 0.0
HEAT_ABOVE_C = 35.0
STORM_WIND_ABOVE_MS = 20.0
HEAVY_RAIN_ABOVE_MM = 20.0
FOG_VISIBILITY_BELOW_M = 1000

# City-day weather flags (on daily means).
CITY_HOT_ABOVE_C = 28.0
CITY_COLD_BELOW_C = 0.0
CITY_WIND_ABOVE_MS = 12.0

# Meteorological seasons by month, in display order.
SEASONS: tuple[tuple[str, tuple[int, ...]], ...] = (
    ("Hiver", (12, 1, 2)),
    ("Printemps", (3, 4, 5)),
    ("Été", (6, 7, 8)),
    ("Automne", (9, 10, 11)),
)

# Defaults filled into the cross-feed daily table when a feed has no value.
CROSS_DEFAULTS: dict[str, object] = {
    "avg_temperature": 15.0,
    "avg_wind_speed": 5.0,
    "avg_usage_pressure": 0.5,
    "critical_stations_count": 0,
    "pollution_episode_flag": False,
}

# Weather history window: the current year and the five before it.
WEATHER_HISTORY_YEARS = 5

# Micrograms per cubic metre of one ppb of a gas at 20 °C and 1 atm.
UGM3_PER_PPB = {"no2": 1.9125, "o3": 1.9957, "co": 1.1642}
