"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve their input columns, including extra columns of any name. Text is never
truncated, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from dishworth.llm import decontamination, language, near_duplicates, pieces, secrets
from dishworth.llm.tables import read_table
from dishworth.session import apply_defaults
from dishworth.storage.workspace import materialize, scratch


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose probability of being in one of the corpus languages exceeds 0.5.

    The model is fitted on rows with a `lang` label and applied to all rows. Texts that are null,
    have no letters or use a script unseen in training are dropped, along with their duplicates.
    """
    apply_defaults(spark)
    return language.keep_languages(docs, language.fit_languages(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest document id in each cluster.

    Identical rows are reduced to one. Rows with no id or no words are not clustered and are kept.
    """
    apply_defaults(spark)
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`.

    Null and empty texts are kept, ids are ignored, and duplicate rows are all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials that appear to be live, leaving widely copied examples unchanged.

    All rows are kept, including duplicates and null texts. A null `source` is not counted as an
    owner.
    """
    apply_defaults(spark)
    return secrets.mask_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the `text` column with `token_ids`, `n_tokens` and `round_trip`.

    Null or empty text produces no tokens. Existing columns with these names are overwritten.
    """
    apply_defaults(spark)
    return pieces.encode_documents(docs, pieces.load_transducer(spark)).drop("text")


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    with scratch(spark) as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
