"""Geocoding of crawled zones using cached results and a pluggable geocoder."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    lower,
    regexp_replace,
    struct,
    trim,
    when,
)

from dishworth.functions.numbers import is_finite
from dishworth.sources.inputs import INPUT_SCHEMAS, ZONE_KEY

# Returns one row per input `city` and `zone`, adding `lat` and `lon` (null if there is no match).
Geocoder = Callable[[DataFrame], DataFrame]

FOUND = "found"
NO_HIT = "no_hit"
PENDING = "pending"


def zone_status(items: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Return each crawled zone's coordinates and geocoding status: found, no hit or pending."""
    has_coordinates = is_finite("lat") & is_finite("lon")
    coordinates = coordinates.select(
        *ZONE_KEY,
        when(has_coordinates, col("lat")).alias("lat"),
        when(has_coordinates, col("lon")).alias("lon"),
        when(has_coordinates, FOUND).otherwise(NO_HIT).alias("status"),
    )
    zones = items.select(*ZONE_KEY).distinct()
    return zones.join(coordinates, list(ZONE_KEY), "left").fillna({"status": PENDING})


def make_service_geocoder(
    lookup: Callable[[str, str], tuple[float, float] | None], max_connections: int = 4
) -> Geocoder:
    """Build a geocoder calling `lookup(city, zone)` from up to `max_connections` tasks at once."""

    def geocode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = [
                lookup(row["city"], row["zone"]) or (None, None)
                for row in batch.to_pylist()
            ]
            for axis, name in enumerate(("lat", "lon")):
                batch = batch.append_column(
                    name, pa.array([p[axis] for p in points], pa.float64())
                )
            yield batch

    def geocode(zones: DataFrame) -> DataFrame:
        partitioned_zones = zones.select(*ZONE_KEY).repartition(
            max_connections, *ZONE_KEY
        )
        return partitioned_zones.mapInArrow(
            geocode_batches, INPUT_SCHEMAS["zone_coordinates"]
        )

    return geocode


def make_gazetteer_geocoder(places: DataFrame) -> Geocoder:
    """Build an offline geocoder backed by a gazetteer. Unmatched zones get null coordinates.

    Matching is case-insensitive and treats spaces and hyphens as equivalent. Among same-named
    places in a city that have coordinates, the highest importance wins, then the lowest id.
    """
    normalized_keys = {
        f"plain_{key}": trim(regexp_replace(lower(key), r"[\s-]+", " "))
        for key in ZONE_KEY
    }
    valid_places = places.filter(is_finite("lat") & is_finite("lon")).withColumns(
        normalized_keys
    )
    candidate = struct("importance", bitwise_not("place_id"), "lat", "lon")
    best_places = valid_places.groupBy(*normalized_keys).agg(
        F.max(candidate).alias("place")
    )

    def geocode(zones: DataFrame) -> DataFrame:
        joined = zones.withColumns(normalized_keys).join(
            best_places, list(normalized_keys), "left"
        )
        return joined.select(*ZONE_KEY, "place.lat", "place.lon")

    return geocode
