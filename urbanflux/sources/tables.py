"""Loading the landed tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Column layout of each landed table. Reading with a declared schema skips
# schema inference (a footer-reading job per table and query) and keeps a
# table whose files drift from the layout from silently changing types.
LANDED_SCHEMAS: dict[str, str] = {
    "station_catalog": ("usaf string, wban string, station_name string, ctry string, icao string, lat double, "
                        "lon double, elev_m double, begin_date string, end_date string"),
    "weather_files": "file_path string, n_bytes bigint, landed_at timestamp",
    "weather_lines": "file_path string, line_no bigint, line string",
    "bike_networks": ("network_id string, name string, "
                      "location struct<city:string,country:string,latitude:double,longitude:double>, "
                      "company array<string>"),
    "bike_network_polls": ("file_path string, network struct<id:string,name:string,stations:array<struct<"
                           "id:string,name:string,latitude:double,longitude:double,free_bikes:int,"
                           "empty_slots:int,timestamp:string,extra:struct<uid:string,slots:int,online:boolean>>>>"),
    "bike_snapshots": ("snapshot_file string, landed_at timestamp, pos int, station_id string, station_name string, "
                       "latitude double, longitude double, bikes_available int, free_slots int, reseau string, "
                       "ville string, timestamp string"),
    "air_snapshots": ("file_path string, landed_at timestamp, results array<struct<location:struct<id:bigint,"
                      "name:string,locality:string,coordinates:struct<latitude:double,longitude:double>>,"
                      "sensors:array<struct<id:bigint,parameter:struct<name:string,units:string>,value:double,"
                      "datetime:string>>>>"),
}

LANDED_TABLES = tuple(LANDED_SCHEMAS)


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet`` (a file or a folder of files)."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    ddl = LANDED_SCHEMAS.get(name)
    reader = spark.read.schema(StructType.fromDDL(ddl)) if ddl else spark.read
    return reader.parquet(path)
