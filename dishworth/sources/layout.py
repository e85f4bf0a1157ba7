"""The crawler's bucket layout, and helpers for extracting metadata from file paths.

BUCKET/data/response/SITE/location/CITY/ZONE/JOB/FILE                  location pages
BUCKET/data/content/SITE/store/CITY/ZONE/JOB/TIME/STORE.jsonlines      store documents
BUCKET/data/processed/SITE/store/CITY/ZONE/JOB/TIME/STORE-menu.csv     menu files
BUCKET/data/processed/SITE/store/CITY/ZONE/JOB/TIME/STORE-store.csv    store files
BUCKET/data/images/SITE/store/CITY/ZONE/JOB/TIME/STORE-ROW.FORMAT      images
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, left, length, lit

from dishworth.functions import paths

# Regexes that the full path of a location page or an image must match.
PAGE_PATH_PATTERN = r"\A[^/]+/data/response/[^/]+/location/[^/]+/[^/]+/[^/]+/[^/]+\z"
IMAGE_PATH_PATTERN = (
    r"\A[^/]+/data/images/[A-Za-z.]+/store/[A-Za-z-]+/[A-Za-z-]+/[^/]+/[T0-9.:-]+/"
    r"[A-Za-z0-9-]+-[0-9]{1,18}\.[A-Za-z0-9]+\z"
)
DOCUMENT_EXTENSION = ".jsonlines"

# File extensions allowed when storing raw content.
STORABLE_EXTENSIONS = (".xml", ".html", ".txt", ".jpg", ".jpeg", ".webp", ".json")
# File extensions eligible for import into the bucket.
IMPORTABLE_EXTENSIONS = (
    ".json",
    ".txt",
    ".xml",
    ".parquet",
    ".jpeg",
    ".jpg",
    ".csv",
    ".jsonlines",
    ".gzip",
    ".html",
)


def is_in_area(path_col: str, area: str) -> Column:
    """Check whether the path is under `BUCKET/data/AREA`."""
    return col(path_col).rlike(rf"\A[^/]+/data/{area}/")


def is_store_file(path_col: str, area: str, suffix: str) -> Column:
    """Check whether the path matches a per-store file in an area such as `content`."""
    folder_pattern = rf"\A[^/]+/data/{area}/[^/]+/store/[^/]+/[^/]+/[^/]+/[^/]+/"
    return col(path_col).rlike(
        rf"{folder_pattern}[^/]+{paths.literal_pattern(suffix)}\z"
    )


def zone_columns(path_col: str) -> list[Column]:
    """Extract the city and zone from the path of a store's file or image."""
    return [
        paths.ancestor_folder_name(path_col, 4).alias("city"),
        paths.ancestor_folder_name(path_col, 3).alias("zone"),
    ]


def store_columns(path_col: str, suffix: str) -> list[Column]:
    """Extract the city, zone and store from the path of a store's file."""
    file_name = paths.file_name(path_col)
    return [
        *zone_columns(path_col),
        left(file_name, length(file_name) - len(suffix)).alias("store"),
    ]


def crawl_columns(path_col: str) -> list[Column]:
    """Extract the job and time that identify a crawl of a store."""
    return [
        paths.ancestor_folder_name(path_col, 2).alias("crawl_job"),
        crawl_time(path_col).alias("crawl_time"),
    ]


def crawl_time(path_col: str) -> Column:
    """Extract the TIME segment, or an empty string if the path has no parent folder."""
    return coalesce(paths.ancestor_folder_name(path_col), lit(""))


def crawled_at(path_col: str) -> Column:
    """Parse the TIME segment as a UTC timestamp, returning null if it is invalid."""
    return (
        concat(crawl_time(path_col), lit("Z")).try_cast("timestamp").alias("crawled_at")
    )


def page_data_path(path_col: str) -> Column:
    """Return the output path for data extracted from a page."""
    replacements = {
        "/data/": "/data-interim/",
        "/response/": "/content/",
        ".html": ".json",
    }
    return paths.rewrite_path(path_col, replacements)


def csv_output_path(path_col: str, kind: str) -> Column:
    """Return the output path for a document's `menu` or `store` CSV file."""
    return csv_input_path(
        paths.rewrite_path(path_col, {"/data/": "/data-interim/"}), kind
    )


def csv_input_path(path_col: Column | str, kind: str) -> Column:
    """Return the path where the table loader expects a document's `menu` or `store` CSV file."""
    return paths.rewrite_path(
        path_col, {"/content/": "/processed/", DOCUMENT_EXTENSION: f"-{kind}.csv"}
    )
