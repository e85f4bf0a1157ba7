"""Pipeline steps shared by several jobs."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dishworth.models import features, serving, trainer
from dishworth.models.features import EMBEDDING_DIMS, EmbeddingDims
from dishworth.models.network import Network
from dishworth.operators import pictures, preparation, recrawls
from dishworth.operators.evaluation import estimated_bytes
from dishworth.operators.keys import require_unique
from dishworth.operators.splitting import (
    SEED,
    TRAIN,
    SplitRatios,
    assign_exact_splits,
    in_split,
)
from dishworth.session import run_concurrently, scale_shuffle_partitions
from dishworth.sources import csv_files
from dishworth.sources.csv_files import MENU_CSV_SPEC, CsvFileSpec
from dishworth.sources.inputs import ITEM_KEY, ZONE_KEY, read_input
from dishworth.sources.listing import get_distinct_images, find_invalid_image_paths
from dishworth.storage import filesystem
from dishworth.storage.exports import (
    export_text,
    read_report,
    require_txt_extension,
    write_report,
)
from dishworth.storage.tables import StoredTable, quarantine
from dishworth.storage.workspace import cached, materialize

log = logging.getLogger(__name__)

BUILT, REUSED = "built", "reused"

# The stages of a dataset build, in groups whose members don't depend on each other.
STAGE_ORDER = (("coordinates", "images", "items"), ("full",), ("dataset",))


def join_inputs(
    spark: SparkSession, data_dir: str, items: DataFrame | None = None
) -> DataFrame:
    """Build the full table by joining `items` (default: `menu_items`) to coordinates and images."""
    return preparation.build_full_table(
        read_input(spark, data_dir, "menu_items") if items is None else items,
        read_input(spark, data_dir, "zone_coordinates"),
        get_distinct_images(read_input(spark, data_dir, "bucket_objects")),
    )


def encoding_widths(spark: SparkSession, data_dir: str) -> EmbeddingDims:
    """Return the dimensions `encode_items` recorded if it wrote the encodings, else the defaults."""
    if filesystem.exists(spark, f"{data_dir}/item_encodings.parquet"):
        return EMBEDDING_DIMS
    return EmbeddingDims(
        *read_report(spark, data_dir, "encodings").get("widths", EMBEDDING_DIMS)
    )


def load_model_inputs(
    spark: SparkSession, data_dir: str, widths: EmbeddingDims | None = None
) -> DataFrame:
    """Return the priced dataset rows that have a valid encoding, joined to that encoding."""
    dataset = read_input(spark, data_dir, "dataset_rows")
    encodings = read_input(spark, data_dir, "item_encodings")
    return features.join_valid_encodings(
        dataset, encodings, widths or encoding_widths(spark, data_dir)
    )


def matrix_table(
    spark: SparkSession, folder: str, name: str = "feature_matrices"
) -> StoredTable:
    return StoredTable(spark, f"{folder}/{name}", ["split"], compression="snappy")


def load_price_network(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> Network:
    """Load the best checkpoint from `model_dir` if given, else the network from `head_weights`."""
    if model_dir:
        return trainer.load_best_network(spark, model_dir)
    return serving.network_from_table(read_input(spark, data_dir, "head_weights"))


def get_zone_partitioned_table(
    spark: SparkSession, output: str, name: str
) -> StoredTable:
    return StoredTable(spark, f"{output}/{name}", ZONE_KEY)


def get_split_partitioned_table(
    spark: SparkSession, output: str, name: str = "dataset"
) -> StoredTable:
    return StoredTable(spark, f"{output}/{name}", ["split"])


def load_csv_files(
    files: DataFrame, kind: CsvFileSpec, table: StoredTable, output: str
) -> DataFrame:
    """Overwrite `table` with the valid records and their crawl time, and quarantine the rest."""
    quarantine_table = quarantine(table.spark, output, f"{kind.name}_records")
    with cached(csv_files.parse_records(files, kind).drop("modified_at")) as records:
        quarantine_table.write(csv_files.bad_records(records))
        return (
            table.write(csv_files.filter_valid_records(records))
            .read()
            .drop("crawled_at")
        )


def load_images(listing: DataFrame, table: StoredTable, output: str) -> StoredTable:
    """Overwrite `table` with the listed images; quarantine paths that don't identify a menu row."""
    quarantine(table.spark, output, "picture_paths").write(
        find_invalid_image_paths(listing)
    )
    return table.write(get_distinct_images(listing))


def split_and_write_dataset(
    df: DataFrame, output: str, ratios: SplitRatios, seed: int, unique_ids: bool = False
) -> DataFrame:
    """Split the rows, and write them as `dataset`, partitioned by split and ordered by item id."""
    spark = df.sparkSession
    dataset = assign_exact_splits(df, ratios, seed, clustered_by=ITEM_KEY)
    if unique_ids:
        require_unique(dataset, ["item_id"])
    table = get_split_partitioned_table(spark, output).write(
        dataset, order_by=["item_id"]
    )
    write_report(spark, output, "split", {"ratios": asdict(ratios), "seed": seed})
    return table.read()


def store_corpus(dataset: DataFrame, output: str, name: str, strict: bool) -> DataFrame:
    """Export the training texts, one per line in id order, and report the rows with null text."""
    require_txt_extension(name)
    train_rows = dataset.filter(in_split(TRAIN)).select(
        "item_id", col("txt").alias("line")
    )
    null_text_rows = train_rows.filter(col("line").isNull()).select("item_id")
    null_count = null_text_rows.count()
    if strict and null_count:
        raise ValueError(
            f"{null_count} train rows have no text, such as {null_text_rows.first().item_id}"
        )
    write_report(
        dataset.sparkSession, output, "corpus", {"train_rows_without_text": null_count}
    )
    quarantine(dataset.sparkSession, output, "untexted_rows").write(null_text_rows)
    lines = train_rows.filter(col("line").isNotNull())
    export_text(lines, f"{output}/{name}", ["line"], ["item_id"])
    return lines


def store_thumbnails(
    dataset: DataFrame, files: DataFrame, output: str, box: int = pictures.THUMBNAIL_BOX
) -> StoredTable:
    """Incrementally update the `thumbnails` table, which is cheaper to scan than a file per item.

    Only new items and changed images are decoded, and any Parquet reader sees each item once.
    """
    table = StoredTable(
        dataset.sparkSession, f"{output}/thumbnails", compression="snappy"
    )
    sources = materialize(pictures.select_thumbnail_sources(dataset, files, box))
    if not table.exists():
        table.write(pictures.thumbnails(sources, files, box), rebalance=False)
        return table.hide_superseded()
    existing = table.read()
    join_keys = sources.columns
    new_thumbnails = pictures.thumbnails(
        materialize(sources.join(existing, join_keys, "anti")), files, box
    )
    if existing.join(sources, join_keys, "anti").isEmpty():
        return table.append(new_thumbnails).hide_superseded()
    merged = existing.join(sources, join_keys, "semi").unionByName(new_thumbnails)
    return table.write(merged, rebalance=False).hide_superseded()


def upsert_menus(table: StoredTable, incoming: DataFrame) -> DataFrame:
    """Upsert incoming menu rows into the table of current menus, and return the changed stores.

    Only the zone partitions with a changed store are read in full and rewritten.
    """
    existing = table.read()
    # The table outgrows any one batch, so sizing shuffles by the input gives too few partitions.
    scale_shuffle_partitions(table.spark, estimated_bytes(existing))
    changes = materialize(recrawls.detect_menu_changes(existing, incoming))
    # Safe to collect: each zone is a partition directory, so this is no larger than a listing.
    changed_zones = [
        tuple(zone) for zone in changes.select(*ZONE_KEY).distinct().collect()
    ]
    if changed_zones:
        partition_rows = table.read_partitions(changed_zones)
        table.replace_partitions(
            recrawls.apply_menu_changes(partition_rows, incoming, changes)
        )
    return changes


@dataclass(frozen=True)
class Stage:
    table: StoredTable
    build: Callable[[], object]

    def ensure(self, rebuild: bool = False) -> str:
        """Build the table if it is incomplete, empty or `rebuild` is set; return BUILT or REUSED."""
        if not rebuild and self.table.has_rows():
            return REUSED
        log.info("building %s", self.table.path)
        self.build()
        return BUILT


def define_stages(
    spark: SparkSession,
    data_dir: str,
    output: str,
    ratios: SplitRatios = SplitRatios(),
    seed: int = SEED,
) -> dict[str, Stage]:
    """Return the stages by name. Each reads only inputs and the stored tables of earlier stages."""
    read = partial(read_input, spark, data_dir)
    coordinates = StoredTable(spark, f"{output}/coordinates")
    images = get_zone_partitioned_table(spark, output, "images")
    items = get_zone_partitioned_table(spark, output, "items")
    full_table = get_zone_partitioned_table(spark, output, "full")

    def build_full() -> None:
        full_table.write(
            preparation.build_full_table(
                items.read(), coordinates.read(), images.read()
            )
        )

    def build_dataset() -> None:
        split_and_write_dataset(
            preparation.dataset_rows(full_table.read()), output, ratios, seed
        )

    return {
        "coordinates": Stage(
            coordinates, lambda: coordinates.write(read("zone_coordinates"))
        ),
        "images": Stage(
            images, lambda: load_images(read("bucket_objects"), images, output)
        ),
        "items": Stage(
            items,
            lambda: load_csv_files(read("csv_files"), MENU_CSV_SPEC, items, output),
        ),
        "full": Stage(full_table, build_full),
        "dataset": Stage(get_split_partitioned_table(spark, output), build_dataset),
    }


def run_stages(
    spark: SparkSession, stages: dict[str, Stage], rebuild: Sequence[str] = ()
) -> dict[str, str]:
    """Build stages that are missing, incomplete or in `rebuild`, and return each stage's status."""
    statuses = {}
    for group in STAGE_ORDER:
        builds = [partial(stages[name].ensure, name in rebuild) for name in group]
        statuses.update(zip(group, run_concurrently(spark, builds)))
    return statuses
