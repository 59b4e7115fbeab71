"""Folder layout and schemas of the written layers (Bronze landing, Silver, Gold)."""

from __future__ import annotations

from dataclasses import dataclass

from urbanflux.functions.types import schema

SILVER_WEATHER = schema(
    "year int, station_id string, timestamp timestamp, temperature double, wind_direction int, "
    "wind_speed double, pressure double, precipitation double, visibility int, file_path string, line_no bigint")

SILVER_BIKES = schema(
    "date string, snapshot_id string, pos int, station_id string, timestamp timestamp, station_name string, "
    "latitude double, longitude double, bikes_available int, free_slots int, total_docks int, reseau string, "
    "ville string")

SILVER_AIR = schema(
    "city string, date date, file_path string, sensor_id string, pollutant string, timestamp timestamp, "
    "value double, unit string, latitude double, longitude double, loc_pos int, sensor_pos int")

# Partition folder value used for bike rows whose snapshot time could not be read.
NULL_DATE_PARTITION = "__null__"


@dataclass(frozen=True)
class Lake:
    """Paths of every layer under one root folder (local, HDFS or object store URI)."""

    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze_velos(self) -> str:
        return self.path("bronze", "velos")

    @property
    def silver_weather(self) -> str:
        return self.path("silver", "weather")

    @property
    def silver_bikes(self) -> str:
        return self.path("silver", "bikes")

    @property
    def silver_air(self) -> str:
        return self.path("silver", "air")

    @property
    def weather_audit(self) -> str:
        return self.path("audit", "weather_files")

    def compacted(self, layer: str) -> str:
        return self.path("compacted", layer)

    def gold(self, feed: str, table: str) -> str:
        return self.path("gold", feed, table)
