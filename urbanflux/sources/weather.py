"""Landed weather files: CSV lines with per-file headers, and the station list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflux.config import WEATHER_HISTORY_YEARS
from urbanflux.functions.geo import seal
from urbanflux.functions.text import csv_tokens, csv_width, strip_ws, unquote, zero_pad

# Raw columns the cleaner reads, by header name, and their output names.
WEATHER_FIELDS: tuple[tuple[str, str], ...] = (
    ("STATION", "station"),
    ("DATE", "date"),
    ("TMP", "tmp"),
    ("WND", "wnd"),
    ("SLP", "slp"),
    ("AA1", "aa1"),
    ("VIS", "vis"),
)
REQUIRED_HEADER = ("STATION", "DATE")

# Header rows take about 100 bytes each, so this many stay within 5 MB.
MAX_BROADCAST_FILES = 50_000

# A header holding a control character (other than tab) or U+FFFD was not decodable text.
_UNREADABLE_TEXT = r"[\p{Cc}\x{FFFD}&&[^\t]]"

_YEAR_IN_PATH = r"meteo/bronze/(\d{4})/"
_FILE_STEM = r"([^/]+)\.csv$"


def first_lines(lines: DataFrame) -> DataFrame:
    """The header line of each file, as ``file_path, line``."""
    return lines.filter(F.col("line_no") == 0).select("file_path", "line")


def file_headers(first: DataFrame) -> DataFrame:
    """One row per file: header names (trimmed, upper-cased), width, readability,
    and the 0-based position of each column the cleaner reads (-1 when absent).

    Takes :func:`first_lines`, so this table has one row per landed file whatever the file lengths.
    """
    head = first.groupBy("file_path").agg(F.min("line").alias("header"))
    tokens = csv_tokens(F.col("header"))
    names = head.select(
        "file_path",
        F.transform(tokens, lambda t: F.upper(strip_ws(unquote(t)))).alias("header_names"),
        F.size(tokens).alias("header_width"),
        F.col("header").rlike(_UNREADABLE_TEXT).alias("header_unreadable"),
    )
    return names.select("*", *[
        (F.array_position("header_names", name).cast("int") - 1).alias(f"pos_{out}") for name, out in WEATHER_FIELDS
    ])


def spread(lines: DataFrame) -> DataFrame:
    """The same lines over at least as many partitions as there are cores.

    Splitting lines is most of the work. A large table is read by many tasks and stays as it
    is; one that few tasks would read is dealt out first.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return lines if lines.rdd.getNumPartitions() >= cores else lines.repartition(cores, "file_path", "line_no")


def data_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line after the header."""
    return lines.filter((F.col("line_no") >= 1) & F.col("line").rlike(r"\S")).select("file_path", "line_no", "line")


def widest_lines(lines: DataFrame) -> DataFrame:
    """The largest number of fields of a data line, ``max_fields``, per file."""
    return data_lines(lines).groupBy("file_path").agg(F.max(csv_width(F.col("line"))).alias("max_fields"))


def lines_with_header(lines: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Every non-blank data line (line_no >= 1), split into raw fields, with its file's header.

    Adds ``tokens`` (the raw fields of the line), ``n_fields`` and the header
    columns of :func:`file_headers`. The header table has one row per landed
    file. Up to ``MAX_BROADCAST_FILES`` files, which are counted first, it is sent
    to all tasks and lines are split where they are read, so only typed columns
    are ever shuffled. With more files, lines are partitioned by file and joined
    there, and the per-file deduplication uses the same partitioning. Lines are
    split inside a one-row generator, so that filters on the fields cannot be
    pushed below it and split the line a second time. ``first`` may give the header lines where
    ``line_no`` is not 0 for them; they then come as data lines too, whose date is no time.
    """
    first = first_lines(lines) if first is None else first
    headers = file_headers(first).drop("header_names")
    few = first.limit(MAX_BROADCAST_FILES + 1).count() <= MAX_BROADCAST_FILES
    joined = spread(data_lines(lines)).join(F.broadcast(headers) if few else headers.hint("shuffle_hash"), "file_path", "inner")
    return seal(joined, csv_tokens(F.col("line")).alias("tokens")).drop("line").withColumn("n_fields", F.size("tokens"))


def field(name: str) -> F.Column:
    """A field of a split line by its place in the file's header; null if either lacks it."""
    place = F.col(f"pos_{name}")
    return F.when((place >= 0) & (place < F.least("n_fields", "header_width")), unquote(F.get("tokens", place)))


def weather_csv_scan(lines: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Raw weather records matched to columns by each file's own header.

    Files whose header lacks STATION or DATE yield nothing. A field is null
    when its column is absent from the header or the line is too short;
    fields beyond the header's width are ignored. Each field is taken out of its line
    once, however often its value is used. ``first`` is that of :func:`lines_with_header`.
    """
    rows = lines_with_header(lines, first).filter((F.col("pos_station") >= 0) & (F.col("pos_date") >= 0))
    names = [out for _, out in WEATHER_FIELDS]
    return seal(rows, *[field(out).alias(out) for out in names]).select(
        "file_path",
        "line_no",
        F.regexp_extract("file_path", _YEAR_IN_PATH, 1).try_cast("int").alias("year"),
        F.regexp_extract("file_path", _FILE_STEM, 1).alias("station_file"),
        *names,
    )


def station_key(usaf, wban, sep: str = "") -> F.Column:
    """Station key: usaf zero-padded to 6, ``sep``, wban zero-padded to 5."""
    return F.concat(zero_pad(usaf, 6), F.lit(sep), zero_pad(wban, 5))


def station_catalog_filter(catalog: DataFrame, country: str = "FR") -> DataFrame:
    """Distinct download keys ``USAF-WBAN`` of the stations of one country.

    The country code is compared exactly after removing surrounding white space.
    """
    return (catalog.filter(strip_ws(F.col("ctry")) == country)
            .select(station_key(F.col("usaf"), F.col("wban"), "-").alias("station_id"))
            .distinct())


def ingest_manifest(catalog: DataFrame, landed_files: DataFrame, current_year: int = 2026,
                    history_years: int = WEATHER_HISTORY_YEARS) -> DataFrame:
    """Station-year files of the country's stations that have not landed yet.

    Each station is expanded to the years ``current_year - history_years``
    through ``current_year``; landed paths are removed with an anti join.
    """
    wanted = station_catalog_filter(catalog).select(
        "station_id",
        F.explode(F.sequence(F.lit(current_year - history_years), F.lit(current_year))).alias("year"),
    ).withColumn(
        "file_path",
        F.concat(F.lit("meteo/bronze/"), F.col("year").cast("string"), F.lit("/"),
                 F.regexp_replace("station_id", "-", ""), F.lit(".csv")),
    )
    landed = landed_files.select("file_path")
    return wanted.join(landed, "file_path", "left_anti").select("station_id", F.col("year").cast("int"), "file_path")
