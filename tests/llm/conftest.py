import os
import re

import pytest

from dishworth.llm.pieces import DEFAULT_MODEL
from dishworth.operators import skew
from dishworth.session import temporary_settings
from dishworth.storage import workspace


@pytest.fixture(scope="session")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture
def as_at_scale(spark, monkeypatch):
    """Simulate large inputs: no size-based broadcasts, a low skew threshold, tiny Arrow batches."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "MIN_ROWS_PER_SALT", 20)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
        "spark.sql.shuffle.partitions": 3,
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def without_python(monkeypatch):
    """Fail the test if a materialized step uses Python UDFs, and return the check for reuse."""
    original_write = workspace._write_and_scan

    def assert_no_python_udfs(df):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not re.search("Python|Pandas|Arrow", plan)
        return df

    monkeypatch.setattr(
        workspace,
        "_write_and_scan",
        lambda df, path: original_write(assert_no_python_udfs(df), path),
    )
    return assert_no_python_udfs
