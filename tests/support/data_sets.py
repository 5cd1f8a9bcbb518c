"""Input dataset folders for running queries in both Spark and DuckDB."""

import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from transitloom.schema import SERVICE_GROUP, TABLES


def sample_folder(scale: str) -> Path:
    """Return a sample dataset's path under ``TEST_DATA_DIR``, or skip the test if that is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder of the sample data sets.")
    return Path(os.environ["TEST_DATA_DIR"]) / scale
