"""Reference SQL (DuckDB) for the cross-feed queries over all landed tables."""

from __future__ import annotations

from urbanflux import config as C
from urbanflux.plans import air_sql, bikes_sql, sql_parts as P, weather_sql

_WIDE = ", ".join(f"a.avg_{p}" for p in C.POLLUTANTS)
_WEATHER = ("avg_temperature, max_temperature, min_temperature, avg_wind_speed, max_wind_speed, avg_pressure, "
            "avg_visibility, is_extreme_hot, is_extreme_cold, is_extreme_wind, temp_anomaly")

MERGED_CTE = (air_sql.AIR_WIDE_CTE + ", "
              + weather_sql.CITY_DAILY_WEATHER_CTE + ", "
              + bikes_sql.CITY_DAILY_BIKES_CTE + f""",
city_daily_merge AS (
  SELECT a.city, a.date, {_WIDE}, a.pollution_episode_flag,
         {", ".join(f"w.{c}" for c in _WEATHER.split(", "))},
         b.avg_usage_pressure, b.critical_stations_count
  FROM air_daily_wide a
  LEFT JOIN city_daily_weather w ON a.city = w.city AND a.date = w.date
  LEFT JOIN city_daily_bikes b ON a.city = b.city AND a.date = b.date
)""")

_COLUMNS = ["city", "date", *[f"avg_{p}" for p in C.POLLUTANTS], "pollution_episode_flag", *_WEATHER.split(", "),
            "avg_usage_pressure", "critical_stations_count"]


def _sql_literal(v) -> str:
    return str(v).lower() if isinstance(v, bool) else repr(v)


_DEFAULTS = ", ".join(
    f"coalesce({c}, {_sql_literal(C.CROSS_DEFAULTS[c])}) AS {c}" if c in C.CROSS_DEFAULTS else c for c in _COLUMNS)

DEFAULTS_CTE = MERGED_CTE + f""",
city_daily_defaults AS (SELECT {_DEFAULTS} FROM city_daily_merge)"""

CITY_DAILY_MERGE = f"WITH {MERGED_CTE} SELECT * FROM city_daily_merge"
CITY_DAILY_DEFAULTS = f"WITH {DEFAULTS_CTE} SELECT * FROM city_daily_defaults"

_XVARS = ("avg_temperature", "avg_wind_speed", "avg_pressure", "avg_visibility", "avg_pm25", "avg_pm10", "avg_no2",
          "avg_usage_pressure", "critical_stations_count")

CROSS_CORRELATION = f"""WITH {DEFAULTS_CTE},
src AS (SELECT {", ".join(f"CAST({v} AS DOUBLE) AS {v}" for v in _XVARS)} FROM city_daily_defaults),
m AS (SELECT {", ".join(f"{P.safe_corr(a, b)} AS c_{i}_{j}" for i, a in enumerate(_XVARS) for j, b in enumerate(_XVARS))} FROM src)
{" UNION ALL ".join(f"SELECT '{a}' AS variable, " + ", ".join(f"c_{i}_{j} AS {b}" for j, b in enumerate(_XVARS)) + " FROM m" for i, a in enumerate(_XVARS))}"""

USAGE_TEMPERATURE_FIT = f"""WITH {DEFAULTS_CTE}
SELECT city,
       CASE WHEN regr_sxx(avg_usage_pressure, avg_temperature) > 0 THEN regr_slope(avg_usage_pressure, avg_temperature) END AS slope,
       CASE WHEN regr_sxx(avg_usage_pressure, avg_temperature) > 0 THEN regr_intercept(avg_usage_pressure, avg_temperature) END AS intercept,
       count(*) AS n_points
FROM city_daily_defaults WHERE avg_temperature IS NOT NULL AND avg_usage_pressure IS NOT NULL GROUP BY city"""

WIND_PM25_PAIRS = (f"WITH {DEFAULTS_CTE} SELECT city, date, avg_wind_speed, avg_pm25 FROM city_daily_defaults "
                   f"WHERE avg_wind_speed IS NOT NULL AND avg_pm25 IS NOT NULL")

CALM_DAY_EPISODE_SHARE = f"""WITH {MERGED_CTE}
SELECT wind_class, count(*) AS n_days, count(*) FILTER (WHERE pollution_episode_flag) AS n_episode_days,
       CAST(count(*) FILTER (WHERE pollution_episode_flag) AS DOUBLE) / count(*) AS episode_share
FROM (SELECT *, CASE WHEN avg_wind_speed < 3 THEN 'calm' ELSE 'windy' END AS wind_class
      FROM city_daily_merge WHERE avg_wind_speed IS NOT NULL) m GROUP BY wind_class"""

HOT_DAY_OZONE = f"""WITH {MERGED_CTE}
SELECT temp_class, count(*) AS n_days, avg(avg_o3) AS avg_o3
FROM (SELECT *, CASE WHEN avg_temperature > 25 THEN 'hot' ELSE 'mild' END AS temp_class
      FROM city_daily_merge WHERE avg_temperature IS NOT NULL AND avg_o3 IS NOT NULL) m GROUP BY temp_class"""

BIKE_USAGE_BY_WEATHER = f"""WITH {MERGED_CTE}
SELECT weather_class, count(*) AS n_days, avg(avg_usage_pressure) AS avg_usage_pressure,
       avg(critical_stations_count) AS avg_critical
FROM (SELECT *, CASE WHEN avg_temperature >= 15 AND avg_temperature <= 22 AND avg_wind_speed < 6
                     THEN 'comfortable' ELSE 'other' END AS weather_class
      FROM city_daily_merge
      WHERE avg_temperature IS NOT NULL AND avg_wind_speed IS NOT NULL AND avg_usage_pressure IS NOT NULL) m
GROUP BY weather_class"""

BIKE_USAGE_DURING_EPISODES = f"""WITH {MERGED_CTE}
SELECT pollution_episode_flag, count(*) AS n_days, avg(avg_usage_pressure) AS avg_usage_pressure,
       avg(critical_stations_count) AS avg_critical
FROM city_daily_merge WHERE avg_usage_pressure IS NOT NULL GROUP BY pollution_episode_flag"""

BIKE_USAGE_IN_RAIN = f"""WITH {weather_sql.BY_CITY_CTE}, {bikes_sql.CITY_DAILY_BIKES_CTE},
rain AS (
  SELECT city, date, CASE WHEN bool_or(precipitation > 0) THEN 'rainy' WHEN bool_and(precipitation = 0) THEN 'dry' END AS rain_class
  FROM (SELECT city, CAST(timestamp AS DATE) AS date, precipitation FROM weather_by_city WHERE precipitation IS NOT NULL) w
  GROUP BY city, date
)
SELECT rain_class, count(*) AS n_days, avg(avg_usage_pressure) AS avg_usage_pressure, avg(critical_stations_count) AS avg_critical
FROM city_daily_bikes b JOIN rain r ON b.city = r.city AND b.date = r.date
WHERE rain_class IS NOT NULL GROUP BY rain_class"""
