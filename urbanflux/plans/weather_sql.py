"""Reference SQL (DuckDB) for the weather queries over ``weather_lines``,
``weather_files`` and ``station_catalog``."""

from __future__ import annotations

from urbanflux import config as C
from urbanflux.plans import sql_parts as P

_TOKEN = ',("(?:[^"]|"")*"|[^,]*)'
_FIELDS = (("STATION", "station"), ("DATE", "date"), ("TMP", "tmp"), ("WND", "wnd"), ("SLP", "slp"),
           ("AA1", "aa1"), ("VIS", "vis"))

WEATHER_SCAN_CTE = f"""headers AS (
  SELECT file_path, list_transform(regexp_extract_all(',' || header, '{_TOKEN}', 1),
                                   lambda t: upper({P.strip_ws(P.unquote('t'))})) AS names
  FROM (SELECT file_path, min(line) AS header FROM weather_lines WHERE line_no = 0 GROUP BY file_path) h
),
positions AS (
  SELECT file_path, len(names) AS header_width,
         {", ".join(f"coalesce(list_position(names, '{n}'), 0) - 1 AS pos_{o}" for n, o in _FIELDS)}
  FROM headers
),
data AS (
  SELECT file_path, line_no, regexp_extract_all(',' || line, '{_TOKEN}', 1) AS tokens
  FROM weather_lines WHERE line_no >= 1 AND regexp_matches(line, '\\S')
),
weather_scan AS (
  SELECT d.file_path, d.line_no,
         TRY_CAST(regexp_extract(d.file_path, 'meteo/bronze/(\\d{{4}})/', 1) AS INTEGER) AS year,
         regexp_extract(d.file_path, '([^/]+)\\.csv$', 1) AS station_file,
         {", ".join(f"CASE WHEN p.pos_{o} >= 0 AND p.pos_{o} < least(len(d.tokens), p.header_width) THEN {P.unquote(f'd.tokens[p.pos_{o} + 1]')} END AS {o}" for _, o in _FIELDS)}
  FROM data d JOIN positions p ON d.file_path = p.file_path
  WHERE p.pos_station >= 0 AND p.pos_date >= 0
)"""

_T, _WD, _WS = P.integer_field("tmp", 0), P.integer_field("wnd", 0), P.integer_field("wnd", 3)
_SLP, _AA1, _VIS = P.integer_field("slp", 0), P.integer_field("aa1", 1), P.integer_field("vis", 0)
_DECODE = f"""CASE WHEN {_T} <> 9999 THEN {_T} / 10.0 END AS temperature,
         CASE WHEN {_WD} IS NOT NULL AND {_WS} IS NOT NULL AND {_WD} <> 999 THEN CAST({_WD} AS INTEGER) END AS wind_direction,
         CASE WHEN {_WD} IS NOT NULL AND {_WS} IS NOT NULL AND {_WS} <> 9999 THEN {_WS} / 10.0 END AS wind_speed,
         CASE WHEN {_SLP} <> 99999 THEN {_SLP} / 10.0 END AS pressure,
         CASE WHEN {_AA1} <> 9999 THEN {_AA1} / 10.0 END AS precipitation,
         CASE WHEN {_VIS} <> 999999 THEN CAST({_VIS} AS INTEGER) END AS visibility"""

_CLEAN_COLS = "year, station_id, timestamp, temperature, wind_direction, wind_speed, pressure, precipitation, visibility"

WEATHER_CLEAN_CTE = WEATHER_SCAN_CTE + f""",
weather_typed AS (
  SELECT file_path, line_no, year, station AS station_id,
         CASE WHEN regexp_matches(date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}$')
              THEN try_strptime(replace(date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS timestamp,
         {_DECODE}
  FROM weather_scan
),
weather_clean AS (
  SELECT {_CLEAN_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path, station_id, timestamp ORDER BY line_no) AS rn
    FROM weather_typed WHERE station_id IS NOT NULL AND station_id <> '' AND timestamp IS NOT NULL) t
  WHERE rn = 1
)"""

WEATHER_CSV_SCAN = f"WITH {WEATHER_SCAN_CTE} SELECT * FROM weather_scan"
WEATHER_DECODE = f"WITH {WEATHER_SCAN_CTE} SELECT file_path, line_no, {_DECODE} FROM weather_scan"
WEATHER_CLEAN = f"WITH {WEATHER_CLEAN_CTE} SELECT * FROM weather_clean"

_KEY = f"{P.zero_pad('usaf', 6)} || '-' || {P.zero_pad('wban', 5)}"

STATION_CATALOG_FILTER = f"SELECT DISTINCT {_KEY} AS station_id FROM station_catalog WHERE {P.strip_ws('ctry')} = 'FR'"

INGEST_MANIFEST = f"""
WITH st AS ({STATION_CATALOG_FILTER}),
wanted AS (
  SELECT station_id, CAST(y AS INTEGER) AS year,
         'meteo/bronze/' || CAST(y AS VARCHAR) || '/' || replace(station_id, '-', '') || '.csv' AS file_path
  FROM st, range(2026 - {C.WEATHER_HISTORY_YEARS}, 2027) r(y)
)
SELECT station_id, year, file_path FROM wanted WHERE file_path NOT IN (SELECT file_path FROM weather_files)
"""

STATION_CITIES_CTE = f"""station_cities AS (
  SELECT station_id, lat AS latitude, lon AS longitude, {P.nearest_city('lat', 'lon')} AS city FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY lat NULLS LAST, lon NULLS LAST) AS rn
    FROM (SELECT {P.zero_pad('usaf', 6)} || {P.zero_pad('wban', 5)} AS station_id, lat, lon FROM station_catalog) k) r
  WHERE rn = 1
)"""

WEATHER_STATION_CITIES = f"WITH {STATION_CITIES_CTE} SELECT * FROM station_cities"

_ANOMALY_CTE = WEATHER_CLEAN_CTE + """,
temps AS (SELECT year(timestamp) AS year, month(timestamp) AS month, temperature,
                 CAST(round(temperature * 10) AS BIGINT) AS t10
          FROM weather_clean WHERE temperature IS NOT NULL),
month_stats AS (
  SELECT month, CAST(sum(t10) AS DOUBLE) / count(*) / 10.0 AS mu,
         sqrt(CAST(count(*) * sum(t10 * t10) - sum(t10) * sum(t10) AS DOUBLE) / (count(*) * (count(*) - 1))) / 10.0 AS sigma
  FROM temps GROUP BY month HAVING count(*) >= 2
),
temperature_anomalies AS (
  SELECT CAST(t.year AS INTEGER) AS year, CAST(t.month AS INTEGER) AS month, count(*) AS n_anomalies,
         min(temperature) AS min_temp, max(temperature) AS max_temp, CAST(sum(t10) AS DOUBLE) / count(*) / 10.0 AS avg_temp
  FROM temps t JOIN month_stats s ON t.month = s.month
  WHERE t.temperature < s.mu - 2 * s.sigma OR t.temperature > s.mu + 2 * s.sigma
  GROUP BY t.year, t.month
)"""

TEMPERATURE_ANOMALIES = f"WITH {_ANOMALY_CTE} SELECT * FROM temperature_anomalies"

ANOMALY_CALENDAR = (f"WITH {_ANOMALY_CTE} SELECT year, "
                    + ", ".join(f"sum(n_anomalies) FILTER (WHERE month = {m}) AS m{m}" for m in range(1, 13))
                    + " FROM temperature_anomalies GROUP BY year")

ANOMALIES_BY_MONTH = (f"WITH {_ANOMALY_CTE} SELECT month, year, sum(n_anomalies) AS n_anomalies "
                      f"FROM temperature_anomalies GROUP BY month, year ORDER BY month, year")

_VARS = ("temperature", "wind_speed", "pressure", "visibility")
WEATHER_CORRELATION = f"""WITH {WEATHER_CLEAN_CTE},
src AS (SELECT {", ".join(f"CAST({v} AS DOUBLE) AS {v}" for v in _VARS)} FROM weather_clean
        WHERE {" AND ".join(f"{v} IS NOT NULL" for v in _VARS)}),
m AS (SELECT {", ".join(f"{P.safe_corr(a, b)} AS c_{a}_{b}" for a in _VARS for b in _VARS)} FROM src)
{" UNION ALL ".join(f"SELECT '{a}' AS variable, " + ", ".join(f"c_{a}_{b} AS {b}" for b in _VARS) + " FROM m" for a in _VARS)}"""

_SEASON = "(CASE " + " ".join(
    f"WHEN month(timestamp) IN ({', '.join(str(m) for m in months)}) THEN '{label}'" for label, months in C.SEASONS) + " END)"

_SEASONAL_CTE = WEATHER_CLEAN_CTE + f""",
seasonal_temperature AS (
  SELECT CAST(year(timestamp) AS INTEGER) AS year, {_SEASON} AS season,
         CAST(sum(CAST(round(temperature * 10) AS BIGINT)) AS DOUBLE) / count(*) / 10.0 AS avg_temp,
         min(temperature) AS min_temp, max(temperature) AS max_temp, count(*) AS n_readings
  FROM weather_clean WHERE temperature IS NOT NULL GROUP BY 1, 2
)"""

SEASONAL_TEMPERATURE = f"WITH {_SEASONAL_CTE} SELECT * FROM seasonal_temperature"

SEASONAL_SERIES = f"""WITH {_SEASONAL_CTE}
SELECT year, replace(replace(season, 'É', 'E'), 'é', 'e') AS season,
       CAST({P.case_map("season", {label: i + 1 for i, (label, _) in enumerate(C.SEASONS)})} AS INTEGER) AS season_order,
       avg_temp, min_temp, max_temp, n_readings
FROM seasonal_temperature ORDER BY year, season_order"""


def _extremes(source: str, keys: str) -> str:
    return f"""SELECT *, frost OR heat OR storm OR heavy_rain OR fog AS is_extreme FROM (
  SELECT {keys}, max(temperature) AS max_temp, min(temperature) AS min_temp, max(wind_speed) AS max_wind,
         coalesce(sum(CAST(round(precipitation * 10) AS BIGINT)), 0) / 10.0 AS total_precip,
         min(visibility) AS min_visibility,
         coalesce(min(temperature) < {C.FROST_BELOW_C}, false) AS frost,
         coalesce(max(temperature) > {C.HEAT_ABOVE_C}, false) AS heat,
         coalesce(max(wind_speed) > {C.STORM_WIND_ABOVE_MS}, false) AS storm,
         coalesce(coalesce(sum(CAST(round(precipitation * 10) AS BIGINT)), 0) / 10.0 > {C.HEAVY_RAIN_ABOVE_MM}, false) AS heavy_rain,
         coalesce(min(visibility) < {C.FOG_VISIBILITY_BELOW_M}, false) AS fog
  FROM (SELECT *, CAST(timestamp AS DATE) AS date FROM {source}) o GROUP BY {keys}) d
WHERE frost OR heat OR storm OR heavy_rain OR fog"""


_EXTREME_CTE = WEATHER_CLEAN_CTE + f", extreme_days AS ({_extremes('weather_clean', 'date')})"
EXTREME_DAYS = f"WITH {_EXTREME_CTE} SELECT * FROM extreme_days"

_FLAGS = ("frost", "heat", "storm", "heavy_rain", "fog")
EXTREME_TYPE_COUNTS = (f"WITH {_EXTREME_CTE} "
                       + " UNION ALL ".join(f"SELECT '{f}' AS extreme_type, count(*) FILTER (WHERE {f}) AS n_days FROM extreme_days" for f in _FLAGS))
EXTREMES_BY_YEAR = (f"WITH {_EXTREME_CTE} SELECT CAST(year(date) AS INTEGER) AS year, "
                    + ", ".join(f"count(*) FILTER (WHERE {f}) AS {f}" for f in _FLAGS)
                    + " FROM extreme_days GROUP BY 1")

BY_CITY_CTE = WEATHER_CLEAN_CTE + ", " + STATION_CITIES_CTE + """,
weather_by_city AS (
  SELECT w.*, s.city FROM weather_clean w JOIN station_cities s ON w.station_id = s.station_id WHERE s.city <> 'unknown'
)"""

CITY_EXTREME_DAYS = f"WITH {BY_CITY_CTE} {_extremes('weather_by_city', 'city, date')}"

CITY_DAILY_WEATHER_CTE = BY_CITY_CTE + f""",
wd AS (
  SELECT city, CAST(timestamp AS DATE) AS date,
         sum(CAST(round(temperature * 10) AS BIGINT)) AS s_t, count(temperature) AS n_t,
         max(temperature) AS max_temperature, min(temperature) AS min_temperature,
         sum(CAST(round(wind_speed * 10) AS BIGINT)) AS s_w, count(wind_speed) AS n_w, max(wind_speed) AS max_wind_speed,
         sum(CAST(round(pressure * 10) AS BIGINT)) AS s_p, count(pressure) AS n_p,
         sum(CAST(visibility AS BIGINT)) AS s_v, count(visibility) AS n_v
  FROM weather_by_city GROUP BY 1, 2
),
we AS (
  SELECT *, CASE WHEN n_t > 0 THEN CAST(s_t AS DOUBLE) / n_t / 10.0 END AS exact_t,
            CASE WHEN n_w > 0 THEN CAST(s_w AS DOUBLE) / n_w / 10.0 END AS exact_w
  FROM wd
),
city_daily_weather AS (
  SELECT city, date,
         {P.half_even('s_t', 'n_t')} / 10.0 AS avg_temperature, max_temperature, min_temperature,
         {P.half_even('s_w', 'n_w')} / 10.0 AS avg_wind_speed, max_wind_speed,
         {P.half_even('s_p', 'n_p')} / 10.0 AS avg_pressure,
         CAST({P.half_even('s_v', 'n_v')} AS DOUBLE) AS avg_visibility,
         coalesce(exact_t > {C.CITY_HOT_ABOVE_C}, false) AS is_extreme_hot,
         coalesce(exact_t < {C.CITY_COLD_BELOW_C}, false) AS is_extreme_cold,
         coalesce(exact_w > {C.CITY_WIND_ABOVE_MS}, false) AS is_extreme_wind,
         round_even(round((exact_t - avg(exact_t) OVER (PARTITION BY city, month(date))) * 10.0, 8), 0) / 10.0 AS temp_anomaly
  FROM we
)"""

CITY_DAILY_WEATHER = f"WITH {CITY_DAILY_WEATHER_CTE} SELECT * FROM city_daily_weather"

STATION_HOUR_COVERAGE = f"""WITH {WEATHER_CLEAN_CTE}
SELECT station_id, CAST(year AS INTEGER) AS year, n_hours,
       CAST(datediff('day', make_date(year, 1, 1), make_date(year + 1, 1, 1)) * 24 AS BIGINT) AS expected_hours,
       n_hours / (datediff('day', make_date(year, 1, 1), make_date(year + 1, 1, 1)) * 24.0) AS coverage,
       n_observations
FROM (SELECT station_id, year(timestamp) AS year, count(DISTINCT date_trunc('hour', timestamp)) AS n_hours,
             count(*) AS n_observations
      FROM weather_clean GROUP BY station_id, year(timestamp)) c"""

CITY_WEATHER_COVERAGE = f"""WITH {BY_CITY_CTE}
SELECT city, CAST(timestamp AS DATE) AS date, count(DISTINCT station_id) AS n_stations, count(*) AS n_readings,
       count(temperature) AS n_temperature
FROM weather_by_city GROUP BY 1, 2"""
