"""Reference SQL (DuckDB) for the air-quality queries, over the landed ``air_snapshots`` table."""

from __future__ import annotations

from urbanflux import config as C
from urbanflux.plans import sql_parts as P

_ISO = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$"
_FOLDER_DATE = "CAST(try_strptime(regexp_extract(file_path, 'date=(\\d{4}-\\d{2}-\\d{2})', 1), '%Y-%m-%d') AS DATE)"


def _iso_utc(text: str) -> str:
    t = f"trim({text})"
    canonical = (f"regexp_extract({t}, '{_ISO}', 1) || 'T' || regexp_extract({t}, '{_ISO}', 2) || "
                 f"coalesce(nullif(left(regexp_extract({t}, '{_ISO}', 3), 3), ''), ':00') || "
                 f"CASE WHEN regexp_extract({t}, '{_ISO}', 5) IN ('', 'Z') THEN '+00:00' "
                 f"ELSE regexp_extract({t}, '{_ISO}', 5) END")
    return (f"(CASE WHEN regexp_matches({t}, '{_ISO}') THEN "
            f"CAST(try_strptime({canonical}, '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC' AS TIMESTAMP) END)")


_POLLUTANT_SUBSTRING = "(CASE " + " ".join(
    f"WHEN contains(replace(lower(parameter_name), '.', ''), '{p}') THEN '{p}'" for p in C.POLLUTANTS) + " END)"
_POLLUTANT_EXACT = ("(CASE WHEN replace(trim(lower(parameter_name)), '.', '') IN ("
                    + ", ".join(f"'{p}'" for p in C.POLLUTANTS) + ") THEN replace(trim(lower(parameter_name)), '.', '') END)")

AIR_FLAT_CTE = f"""air_flat AS (
  SELECT t.file_path, CAST(t.loc_pos AS INTEGER) AS loc_pos, CAST(u.sensor_pos AS INTEGER) AS sensor_pos,
         t.loc.location.id AS location_id, t.loc.location.locality AS locality,
         t.loc.location.coordinates.latitude AS latitude, t.loc.location.coordinates.longitude AS longitude,
         u.s.id AS sensor_id, u.s.parameter.name AS parameter_name, u.s.parameter.units AS unit,
         u.s.value AS value, u.s.datetime AS datetime
  FROM (SELECT file_path, unnest(results) AS loc, unnest(range(len(results))) AS loc_pos
        FROM air_snapshots WHERE len(results) > 0) t,
       LATERAL (SELECT unnest(t.loc.sensors) AS s, unnest(range(len(t.loc.sensors))) AS sensor_pos
                WHERE len(t.loc.sensors) > 0) u
)"""

_CITY = (f"(CASE WHEN {P.nearest_city('latitude', 'longitude')} <> 'unknown' "
         f"THEN {P.nearest_city('latitude', 'longitude')} ELSE {P.city_in_text('locality')} END)")

AIR_READINGS_CTE = AIR_FLAT_CTE + f""",
air_readings AS (
  SELECT file_path, loc_pos, sensor_pos, CAST(sensor_id AS VARCHAR) AS sensor_id, pollutant,
         coalesce({_iso_utc('datetime')}, CAST({_FOLDER_DATE} AS TIMESTAMP)) AS timestamp,
         value, unit, latitude, longitude, city
  FROM (SELECT *, {_POLLUTANT_SUBSTRING} AS pollutant, {_CITY} AS city FROM air_flat) f
  WHERE pollutant IS NOT NULL AND value IS NOT NULL AND value >= {C.AIR_VALUE_MIN} AND value <= {C.AIR_VALUE_MAX}
    AND city IS NOT NULL
)"""

AIR_CLEAN_CTE = AIR_READINGS_CTE + """,
air_clean AS (
  SELECT sensor_id, pollutant, timestamp, value, unit, latitude, longitude, city, CAST(timestamp AS DATE) AS date
  FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, pollutant, timestamp
                                     ORDER BY file_path, loc_pos, sensor_pos) AS rn FROM air_readings) r
  WHERE rn = 1
)"""

_EPISODE_LIMIT = P.case_map("pollutant", C.EPISODE_LIMITS)

AIR_WIDE_CTE = AIR_CLEAN_CTE + f""",
air_daily_stats AS (
  SELECT city, date, pollutant, CAST(sum(v10) AS DOUBLE) / 1e10 / count(*) AS avg_value, max(value) AS max_value,
         count(*) AS measurement_count, sum(v10) AS s10
  FROM (SELECT *, CAST(CAST(value AS DECIMAL(38,10)) * 10000000000 AS HUGEINT) AS v10 FROM air_clean) c
  GROUP BY city, date, pollutant
),
air_exceedance AS (
  SELECT city, date, pollutant, avg_value, coalesce(avg_value > {_EPISODE_LIMIT}, false) AS threshold_exceeded,
         s10, measurement_count
  FROM air_daily_stats
),
air_daily_wide AS (
  SELECT city, date, {", ".join(f"max(CASE WHEN pollutant = '{p}' THEN avg_value END) AS avg_{p}" for p in C.POLLUTANTS)},
         bool_or(threshold_exceeded) AS pollution_episode_flag,
         {", ".join(f"max(CASE WHEN pollutant = '{p}' THEN s10 END) AS s10_{p}" for p in C.POLLUTANTS)},
         {", ".join(f"max(CASE WHEN pollutant = '{p}' THEN measurement_count END) AS n_{p}" for p in C.POLLUTANTS)}
  FROM air_exceedance GROUP BY city, date
)"""

_RATIOS = ", ".join(
    f"{P.half_even(f's10_{p} * 1000', f'n_{p} * 10000000000 * {int(C.INDEX_LIMITS[p])}')} / 10.0 AS {p}_ratio"
    for p in C.POLLUTANTS)

AIR_INDEX_CTE = AIR_WIDE_CTE + f""",
air_quality_index AS (
  SELECT *, CASE WHEN coalesce({", ".join(f"{p}_ratio" for p in C.POLLUTANTS)}) IS NULL THEN NULL
            ELSE greatest({", ".join(f"coalesce({p}_ratio, -1e308)" for p in C.POLLUTANTS)}) END AS aqi_score
  FROM (SELECT lower(trim(city)) AS city, upper(substr(lower(trim(city)), 1, 1)) || substr(lower(trim(city)), 2) AS city_label,
               date, {", ".join(f"avg_{p}" for p in C.POLLUTANTS)}, pollution_episode_flag, {_RATIOS}
        FROM air_daily_wide) w
)"""

AIR_SNAPSHOT_SCAN = f"""
SELECT file_path, {_FOLDER_DATE} AS folder_date,
       regexp_extract(file_path, '([^/]+)\\.json$', 1) AS snapshot_id,
       CAST(try_strptime(strftime({_FOLDER_DATE}, '%Y-%m-%d') || ' ' ||
            regexp_extract(file_path, 'snapshots_(\\d{{2}})(\\d{{2}})(\\d{{2}})', 1) || ':' ||
            regexp_extract(file_path, 'snapshots_(\\d{{2}})(\\d{{2}})(\\d{{2}})', 2) || ':' ||
            regexp_extract(file_path, 'snapshots_(\\d{{2}})(\\d{{2}})(\\d{{2}})', 3), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS capture_time,
       CAST(coalesce(len(results), 0) AS INTEGER) AS n_locations
FROM air_snapshots
"""

AIR_FLATTEN = f"WITH {AIR_FLAT_CTE} SELECT * FROM air_flat"

AIR_POLLUTANT_NORMALIZE = (f"WITH {AIR_FLAT_CTE} SELECT file_path, loc_pos, sensor_pos, {_POLLUTANT_SUBSTRING} AS pollutant "
                           f"FROM air_flat WHERE {_POLLUTANT_SUBSTRING} IS NOT NULL")

AIR_POLLUTANT_EXACT_MATCH = (f"WITH {AIR_FLAT_CTE} SELECT file_path, loc_pos, sensor_pos, {_POLLUTANT_EXACT} AS pollutant "
                             f"FROM air_flat WHERE {_POLLUTANT_EXACT} IS NOT NULL")

AIR_VALUE_FILTER = (f"WITH {AIR_FLAT_CTE} SELECT file_path, loc_pos, sensor_pos, value FROM air_flat "
                    f"WHERE value IS NOT NULL AND value >= {C.AIR_VALUE_MIN} AND value <= {C.AIR_VALUE_MAX}")

AIR_TIME_NORMALIZE = (f"WITH {AIR_FLAT_CTE} SELECT file_path, loc_pos, sensor_pos, "
                      f"coalesce({_iso_utc('datetime')}, CAST({_FOLDER_DATE} AS TIMESTAMP)) AS timestamp FROM air_flat")

NEAREST_CITY = (f"WITH {AIR_FLAT_CTE} SELECT location_id, latitude, longitude, "
                f"{P.nearest_city('latitude', 'longitude')} AS city "
                f"FROM (SELECT DISTINCT location_id, latitude, longitude FROM air_flat) l")

CITY_LOCALITY_FALLBACK = (f"WITH {AIR_FLAT_CTE} SELECT * FROM (SELECT location_id, latitude, longitude, locality, {_CITY} AS city "
                          f"FROM (SELECT DISTINCT location_id, latitude, longitude, locality FROM air_flat) l) c "
                          f"WHERE city IS NOT NULL")

AIR_CLEAN = f"WITH {AIR_CLEAN_CTE} SELECT * FROM air_clean"

AIR_CLEAN_PER_DOCUMENT = f"""WITH {AIR_READINGS_CTE}
SELECT file_path, sensor_id, pollutant, timestamp, value, unit, latitude, longitude, city, CAST(timestamp AS DATE) AS date
FROM (SELECT *, row_number() OVER (PARTITION BY file_path, sensor_id, pollutant, timestamp
                                   ORDER BY loc_pos, sensor_pos) AS rn FROM air_readings) r
WHERE rn = 1"""

AIR_DAILY_STATS = (f"WITH {AIR_WIDE_CTE} SELECT city, date, pollutant, avg_value, max_value, measurement_count "
                   f"FROM air_daily_stats")
AIR_EXCEEDANCE = f"WITH {AIR_WIDE_CTE} SELECT city, date, pollutant, avg_value, threshold_exceeded FROM air_exceedance"
AIR_DAILY_WIDE = (f"WITH {AIR_WIDE_CTE} SELECT city, date, {', '.join(f'avg_{p}' for p in C.POLLUTANTS)}, "
                  f"pollution_episode_flag FROM air_daily_wide")

EPISODE_DAYS = f"""WITH {AIR_WIDE_CTE}
SELECT city, date, pollutants, CAST(len(pollutants) AS INTEGER) AS n_pollutants FROM (
  SELECT city, date, list_filter([{", ".join(
      f"CASE WHEN bool_or(pollutant = '{p}' AND threshold_exceeded) THEN '{p}' END" for p in C.EPISODE_LIMITS)}],
      lambda x: x IS NOT NULL) AS pollutants
  FROM air_exceedance GROUP BY city, date) e
WHERE len(pollutants) > 0"""

AIR_QUALITY_INDEX = (f"WITH {AIR_INDEX_CTE} SELECT city, city_label, date, {', '.join(f'avg_{p}' for p in C.POLLUTANTS)}, "
                     f"pollution_episode_flag, {', '.join(f'{p}_ratio' for p in C.POLLUTANTS)}, aqi_score "
                     f"FROM air_quality_index")

CITY_WORST_DAY = f"""WITH {AIR_INDEX_CTE}
SELECT city, city_label, date, aqi_score,
       CASE WHEN aqi_score <= 50 THEN 'low' WHEN aqi_score <= 100 THEN 'moderate' ELSE 'high' END AS band
FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY aqi_score DESC, date ASC) AS rn
      FROM air_quality_index WHERE aqi_score IS NOT NULL) r
WHERE rn = 1"""

_DISPLAY = ("pm25", "pm10", "no2", "o3")
_LONG = " UNION ALL ".join(
    f"SELECT city, city_label, date, '{C.POLLUTANT_LABELS[p]}' AS label, avg_{p} AS value, "
    f"{C.INDEX_LIMITS[p]} AS \"limit\" FROM air_quality_index" for p in _DISPLAY)

AIR_LONG_FORMAT = f"""WITH {AIR_INDEX_CTE}, long AS ({_LONG})
SELECT city_label, date, label, value, "limit" FROM long ORDER BY label ASC, value DESC NULLS LAST"""

_PROFILE = " UNION ALL ".join(
    f"SELECT city, date, '{p}' AS pollutant, avg_{p} / {C.INDEX_LIMITS[p]} * 100.0 AS percent FROM air_quality_index"
    for p in C.POLLUTANTS)

AIR_LIMIT_PROFILE = f"WITH {AIR_INDEX_CTE} {_PROFILE}"

AIR_ZSCORES = f"""WITH {AIR_INDEX_CTE}, st AS (
  SELECT {", ".join(f"avg(avg_{p}) AS m_{p}, stddev_samp(avg_{p}) AS s_{p}" for p in C.POLLUTANTS)} FROM air_quality_index)
SELECT city_label, date, {", ".join(f"(avg_{p} - m_{p}) / (s_{p} + 1e-9) AS z_{p}" for p in C.POLLUTANTS)}
FROM air_quality_index, st"""

AQI_RANKING = f"""WITH {AIR_INDEX_CTE}
SELECT city_label, date, {", ".join(f"avg_{p}" for p in C.POLLUTANTS)}, aqi_score,
       CASE WHEN pollution_episode_flag THEN 'EPISODE' ELSE 'OK' END AS episode_label
FROM air_quality_index ORDER BY aqi_score DESC NULLS LAST"""

AIR_COVERAGE = f"WITH {AIR_WIDE_CTE} SELECT count(*) AS n_rows, count(DISTINCT city) AS n_cities FROM air_daily_wide"

_MAP_LAT = P.case_map("city", {c: v[0] for c, v in C.MAP_COORDINATES.items()})
_MAP_LON = P.case_map("city", {c: v[1] for c, v in C.MAP_COORDINATES.items()})

AIR_MAP_POINTS = f"""WITH {AIR_INDEX_CTE}, long AS ({_LONG})
SELECT city, city_label, date, {_MAP_LAT} AS lat, {_MAP_LON} AS lon, label, value, "limit",
       CASE WHEN value IS NOT NULL THEN least(greatest(value / "limit" * 40.0 + 8.0, 8.0), 80.0) END AS size
FROM long"""

DOMINANT_POLLUTANT = f"""WITH {AIR_INDEX_CTE}, profile AS ({_PROFILE}),
per AS (SELECT city, pollutant, avg(percent) AS mean_percent, count(*) AS n_days,
               {P.case_map("pollutant", {p: i for i, p in enumerate(C.POLLUTANTS)})} AS ord
        FROM profile WHERE percent IS NOT NULL GROUP BY city, pollutant)
SELECT city, pollutant, mean_percent, n_days FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY mean_percent DESC, ord ASC) AS rn FROM per) r
WHERE rn = 1"""

POLLUTION_DAILY_CHANGE = f"""WITH {AIR_WIDE_CTE}
SELECT city, pollutant, date, avg_value,
       lag(date) OVER w AS prev_date, lag(avg_value) OVER w AS prev_avg, avg_value - lag(avg_value) OVER w AS change
FROM air_daily_stats WINDOW w AS (PARTITION BY city, pollutant ORDER BY date)"""
