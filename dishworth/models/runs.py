"""Store a training run's models, losses, reports and predictions under a single run ID."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from dishworth.operators.batches import create_local_dataframe
from dishworth.sources.inputs import INPUT_SCHEMAS
from dishworth.storage import filesystem, run_outputs
from dishworth.storage.exports import read_report, write_report
from dishworth.storage.workspace import materialize, resolve_output_folder

ENCODERS_FILE = "encoders.json"


@dataclass(frozen=True)
class Run:
    spark: SparkSession
    output: str
    run_id: str

    @classmethod
    def start(
        cls, spark: SparkSession, output_dir: str | None, run_id: str | None = None
    ) -> "Run":
        """Start a run with its UTC start time as the ID, or resume the run with `run_id`."""
        run_id = run_id or datetime.now(UTC).strftime("%Y%m%dT%H%M%SZ")
        return cls(
            spark,
            resolve_output_folder(spark, output_dir, "training"),
            quote(run_id, safe=""),
        )

    def model_folder(self, model: str) -> str:
        return f"{self.output}/models/{model}/{self.run_id}"

    def report(self, model: str, metrics: dict) -> None:
        write_report(self.spark, self.output, f"{self.run_id}/{model}", metrics)

    def save_encoders(self, model: str, metadata: dict) -> None:
        """Record in the model's folder which encoders produced its features."""
        filesystem.write_json(
            self.spark, f"{self.model_folder(model)}/{ENCODERS_FILE}", metadata
        )

    def reported(self, model: str) -> dict:
        return read_report(self.spark, self.output, f"{self.run_id}/{model}")

    def log(
        self,
        model: str,
        trial: int,
        epoch: int,
        losses: Mapping[str, tuple[float, int | None]],
    ) -> None:
        """Log an epoch as a single batch. `losses` maps each metric to (loss, row count)."""
        now = datetime.now(UTC)
        rows = [
            (
                unquote(self.run_id),
                model,
                trial,
                epoch,
                0,
                metric,
                loss,
                _as_int(count),
                now,
            )
            for metric, (loss, count) in losses.items()
        ]
        name = f"{self.run_id}-{model}-{trial}-{epoch}"
        run_outputs.write_losses(
            self.spark, self.output, name, rows, INPUT_SCHEMAS["training_log"]
        )

    def submit(self, model: str, predictions: DataFrame) -> DataFrame:
        """Write the predictions to `submissions/RUN/MODEL.csv` and return them.

        They are materialized first, so a failing model leaves no submission behind.
        """
        predictions = materialize(predictions)
        run_outputs.write_submission(predictions, self.output, self.run_id, model)
        return predictions

    def submissions(self) -> DataFrame:
        """Read this run's predictions from the submission CSV files."""
        return self._own(
            run_outputs.read_submissions(self.spark, self.output), "submissions"
        )

    def losses(self) -> DataFrame:
        """Read this run's rows from the training log."""
        schema = INPUT_SCHEMAS["training_log"]
        return self._own(
            run_outputs.read_losses(self.spark, self.output, schema), "training_log"
        )

    def _own(self, df: DataFrame | None, table: str) -> DataFrame:
        if df is None:
            return create_local_dataframe(self.spark, [], INPUT_SCHEMAS[table])
        return df.filter(df.run_id == unquote(self.run_id))


def _as_int(count: int | None) -> int | None:
    """Clamp a row count to int32. With one batch per epoch, its weight does not affect the mean."""
    return count and min(count, 2**31 - 1)
