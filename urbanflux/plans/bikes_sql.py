"""Reference SQL (DuckDB) for the bike-share queries over ``bike_snapshots``,
``bike_networks`` and ``bike_network_polls``."""

from __future__ import annotations

from urbanflux import config as C
from urbanflux.plans import sql_parts as P

_BIKE_TIME = r"^\d{4}-\d{2}-\d{2}T(\d{2}-\d{2}-\d{2}|\d{2}:\d{2}:\d{2})Z$"
_EMPTY = round(C.BIKE_EMPTY_BELOW * 1000)
_FULL = round(C.BIKE_FULL_ABOVE * 1000)
_FIELDS = "station_id, station_name, latitude, longitude, bikes_available, free_slots, reseau, ville, timestamp"

BIKE_RECORDS_CTE = f"""bike_records AS (
  SELECT regexp_replace(regexp_replace(snapshot_file, '^velos/', ''), '\\.json$', '') AS snapshot_id,
         CAST(pos AS INTEGER) AS pos, {_FIELDS}
  FROM bike_snapshots
)"""

BIKE_CLEAN_CTE = BIKE_RECORDS_CTE + f""",
bike_kept AS (
  SELECT snapshot_id, pos, station_id,
         CASE WHEN regexp_matches(timestamp, '{_BIKE_TIME}')
              THEN try_strptime(substr(timestamp, 1, 10) || ' ' || substr(timestamp, 12, 2) || ':' ||
                                substr(timestamp, 15, 2) || ':' || substr(timestamp, 18, 2), '%Y-%m-%d %H:%M:%S') END AS ts,
         station_name, latitude, longitude,
         coalesce(bikes_available, 0) AS bikes_available, coalesce(free_slots, 0) AS free_slots, reseau, ville
  FROM bike_records
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (bikes_available IS NULL AND free_slots IS NULL)
),
bike_source AS (
  SELECT snapshot_id, pos, station_id, ts AS timestamp, station_name, latitude, longitude, bikes_available, free_slots,
         bikes_available + free_slots AS total_docks, reseau, ville
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id, ts ORDER BY snapshot_id, pos) AS rn
        FROM bike_kept WHERE bikes_available + free_slots > 0) k
  WHERE rn = 1
),
bike_filled AS (
  SELECT *, {P.half_even('CAST(bikes_available AS BIGINT) * 1000', 'total_docks')} AS fill_milli FROM bike_source
)"""

_CLEAN_COLS = "station_id, timestamp, station_name, latitude, longitude, bikes_available, free_slots, total_docks, reseau, ville"

BIKE_NETWORK_FILTER = """
SELECT network_id, name, coalesce(location.city, 'inconnue') AS city FROM bike_networks
WHERE upper(location.country) = 'FR'
"""

BIKE_SNAPSHOT_FLATTEN = f"""
WITH nets AS ({BIKE_NETWORK_FILTER}),
polls AS (
  SELECT regexp_extract(file_path, 'velos/api/([^/]+)/', 1) AS network_id,
         regexp_extract(file_path, '([^/]+)\\.json$', 1) AS timestamp, network.stations AS stations
  FROM bike_network_polls
),
rows AS (
  SELECT p.network_id, p.timestamp, n.name AS reseau, n.city AS ville,
         unnest(p.stations) AS s, unnest(range(len(p.stations))) AS pos
  FROM polls p JOIN nets n ON p.network_id = n.network_id WHERE len(p.stations) > 0
)
SELECT network_id, timestamp, CAST(pos AS INTEGER) AS pos, s.id AS station_id, s.name AS station_name,
       s.latitude AS latitude, s.longitude AS longitude, s.free_bikes AS bikes_available, s.empty_slots AS free_slots,
       reseau, ville
FROM rows
"""

BIKE_SNAPSHOT_SCAN = f"WITH {BIKE_RECORDS_CTE} SELECT * FROM bike_records"

BIKE_CLEAN = f"WITH {BIKE_CLEAN_CTE} SELECT {_CLEAN_COLS} FROM bike_source"

BIKE_FILL_RATIO = f"WITH {BIKE_CLEAN_CTE} SELECT station_id, timestamp, fill_milli / 1000.0 AS fill_ratio FROM bike_filled"


def _alerts(cond: str) -> str:
    order = "timestamp NULLS LAST, snapshot_id, pos"
    return f"""WITH {BIKE_CLEAN_CTE}
SELECT station_id,
       first(station_name ORDER BY {order}) FILTER (WHERE station_name IS NOT NULL) AS station_name,
       first(ville ORDER BY {order}) FILTER (WHERE ville IS NOT NULL) AS city,
       count(*) AS n_alerts, CAST(sum(fill_milli) AS DOUBLE) / count(*) / 1000.0 AS avg_fill
FROM bike_filled WHERE {cond} AND station_id IS NOT NULL
GROUP BY station_id ORDER BY n_alerts DESC"""


STATIONS_NEAR_EMPTY = _alerts(f"fill_milli < {_EMPTY}")
STATIONS_SATURATED = _alerts(f"fill_milli > {_FULL}")

STATION_RANKING = f"""WITH {BIKE_CLEAN_CTE}
SELECT station_id, station_name, ville AS city,
       {P.half_even('sum(fill_milli)', 'count(*)')} / 1000.0 AS avg_fill,
       {P.half_even('sum(bikes_available) * 1000', 'count(*)')} / 1000.0 AS avg_bikes,
       {P.half_even('sum(free_slots) * 1000', 'count(*)')} / 1000.0 AS avg_slots,
       count(*) AS n_snapshots
FROM bike_filled WHERE station_id IS NOT NULL AND station_name IS NOT NULL AND ville IS NOT NULL
GROUP BY station_id, station_name, ville
ORDER BY CAST(sum(fill_milli) AS DOUBLE) / count(*) DESC"""

BIKE_HOURLY_PROFILE = f"""WITH {BIKE_CLEAN_CTE}
SELECT CAST(hour(timestamp) AS INTEGER) AS hour,
       {P.half_even('sum(bikes_available) * 1000', 'count(*)')} / 1000.0 AS avg_bikes,
       {P.half_even('sum(fill_milli)', 'count(*)')} / 1000.0 AS avg_fill
FROM bike_filled WHERE timestamp IS NOT NULL GROUP BY hour(timestamp)"""

CITY_BIKE_BALANCE = f"""WITH {BIKE_CLEAN_CTE}
SELECT ville AS city, count(DISTINCT station_id) AS n_stations, CAST(sum(bikes_available) AS BIGINT) AS total_bikes,
       CAST(sum(free_slots) AS BIGINT) AS total_slots, {P.half_even('sum(fill_milli)', 'count(*)')} / 1000.0 AS avg_fill
FROM bike_filled WHERE ville IS NOT NULL GROUP BY ville"""

BIKE_SHORTAGE_ZONES = f"""WITH {BIKE_CLEAN_CTE}
SELECT CAST(floor(latitude * 100) AS INTEGER) AS cell_lat, CAST(floor(longitude * 100) AS INTEGER) AS cell_lon,
       count(*) AS n_rows, count(*) FILTER (WHERE fill_milli < {_EMPTY}) AS n_empty,
       count(DISTINCT station_id) AS n_stations,
       CAST(count(*) FILTER (WHERE fill_milli < {_EMPTY}) AS DOUBLE) / count(*) AS empty_share
FROM bike_filled GROUP BY 1, 2"""

CITY_DAILY_BIKES_CTE = BIKE_CLEAN_CTE + f""",
city_daily_bikes AS (
  SELECT city, date, {P.half_even('sum(fill_milli)', 'count(*) * 10')} / 100.0 AS avg_usage_pressure,
         count(DISTINCT CASE WHEN fill_milli < {_EMPTY} OR fill_milli > {_FULL} THEN station_id END) AS critical_stations_count
  FROM (SELECT {P.nearest_city('latitude', 'longitude')} AS city, CAST(timestamp AS DATE) AS date, station_id, fill_milli
        FROM bike_filled WHERE timestamp IS NOT NULL) b
  WHERE city <> 'unknown' GROUP BY city, date
)"""

CITY_DAILY_BIKES = f"WITH {CITY_DAILY_BIKES_CTE} SELECT * FROM city_daily_bikes"

STATION_DAILY_BALANCE = f"""WITH {BIKE_CLEAN_CTE}
SELECT station_id, CAST(timestamp AS DATE) AS date, count(*) AS n_snapshots,
       count(*) FILTER (WHERE fill_milli < {_EMPTY}) AS n_empty,
       count(*) FILTER (WHERE fill_milli > {_FULL}) AS n_saturated,
       CAST(sum(fill_milli) AS DOUBLE) / count(*) / 1000.0 AS avg_fill
FROM bike_filled WHERE timestamp IS NOT NULL AND station_id IS NOT NULL GROUP BY 1, 2"""

BIKE_STATION_ACTIVITY = f"""WITH {BIKE_CLEAN_CTE},
known AS (
  SELECT s.station_id, s.timestamp, s.bikes_available FROM bike_source s
  JOIN bike_records r ON r.snapshot_id = s.snapshot_id AND r.pos = s.pos AND r.station_id = s.station_id
  WHERE r.bikes_available IS NOT NULL AND s.timestamp IS NOT NULL
  GROUP BY ALL
),
changes AS (
  SELECT station_id, timestamp, bikes_available - lag(bikes_available) OVER (PARTITION BY station_id ORDER BY timestamp) AS change
  FROM known
),
hours AS (
  SELECT station_id, CAST(timestamp AS DATE) AS date, hour(timestamp) AS h, count(*) AS n,
         sum(greatest(-change, 0)) AS taken, sum(greatest(change, 0)) AS returned
  FROM changes WHERE change IS NOT NULL GROUP BY ALL
)
SELECT station_id, date, CAST(sum(n) AS BIGINT) AS n_changes, CAST(sum(taken) AS BIGINT) AS n_taken,
       CAST(sum(returned) AS BIGINT) AS n_returned,
       first(h ORDER BY taken + returned DESC, h) FILTER (WHERE taken + returned > 0) AS busiest_hour
FROM hours GROUP BY station_id, date"""
