"""Bike-share landed data: network catalogue, poll responses and snapshot records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN_NETWORK_CITY = "inconnue"

# Field order of a snapshot record, as landed in snapshot documents.
SNAPSHOT_RECORD_FIELDS = ("station_id", "station_name", "latitude", "longitude",
                          "bikes_available", "free_slots", "reseau", "ville", "timestamp")

SNAPSHOT_RECORD_SCHEMA = ("station_id string, station_name string, latitude double, longitude double, "
                          "bikes_available int, free_slots int, reseau string, ville string, timestamp string")


def bike_network_filter(networks: DataFrame, country: str = "FR") -> DataFrame:
    """Networks whose upper-cased (untrimmed) country equals ``country``.

    The city is the catalogue's city text, or ``inconnue`` when missing.
    """
    return networks.filter(F.upper(F.col("location.country")) == country).select(
        "network_id", "name",
        F.coalesce(F.col("location.city"), F.lit(UNKNOWN_NETWORK_CITY)).alias("city"))


def bike_snapshot_flatten(polls: DataFrame, selected_networks: DataFrame) -> DataFrame:
    """One snapshot record per station of each landed response of a selected network.

    The network and poll round come from the path
    ``velos/api/<network_id>/<YYYY-MM-DDTHH-MM-SSZ>.json``; every station of a
    round gets the round's time. The selected networks are a filtered
    catalogue (tens to thousands of rows); Spark broadcasts them when their
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    located = polls.select(
        F.regexp_extract("file_path", r"velos/api/([^/]+)/", 1).alias("network_id"),
        F.regexp_extract("file_path", r"([^/]+)\.json$", 1).alias("timestamp"),
        F.col("network.stations").alias("stations"),
    )
    nets = selected_networks.select("network_id", F.col("name").alias("reseau"), F.col("city").alias("ville"))
    joined = located.join(nets, "network_id", "inner")
    exploded = joined.select("network_id", "timestamp", "reseau", "ville",
                             F.posexplode("stations").alias("pos", "s"))
    return exploded.select(
        "network_id", "timestamp", F.col("pos").cast("int"),
        F.col("s.id").alias("station_id"), F.col("s.name").alias("station_name"),
        F.col("s.latitude").alias("latitude"), F.col("s.longitude").alias("longitude"),
        F.col("s.free_bikes").alias("bikes_available"), F.col("s.empty_slots").alias("free_slots"),
        "reseau", "ville")


def snapshot_id_of(path) -> F.Column:
    """Snapshot id of a landed snapshot: the file name without folder and ``.json``.

    Documents written by Spark land as ``.../snapshot=<id>/part-*``; the id is
    then the folder value.
    """
    from_folder = F.regexp_extract(path, r"snapshot=([^/]+)/", 1)
    from_name = F.regexp_extract(path, r"([^/]+)\.json$", 1)
    return F.when(from_folder != "", from_folder).otherwise(from_name)


def bike_snapshot_scan(snapshots: DataFrame) -> DataFrame:
    """Snapshot records with their snapshot id and position in the file, fields unchanged."""
    return snapshots.select(
        F.regexp_replace(F.regexp_replace("snapshot_file", r"^velos/", ""), r"\.json$", "").alias("snapshot_id"),
        F.col("pos").cast("int"),
        *SNAPSHOT_RECORD_FIELDS,
    )
