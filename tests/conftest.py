import os
from pathlib import Path

import pytest

from idweave.session import build_session
from idweave.sources.tables import RAW_SCHEMAS


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", app_name="idweave-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def write_raw(spark, tmp_path):
    """Write small raw tables (lists of tuples) as Parquet under a fresh root; return the root."""

    def _write(**tables):
        root = tmp_path / "raw"
        for name in RAW_SCHEMAS:
            rows = tables.get(name, [])
            spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(str(root / f"{name}.parquet"))
        return str(root)

    return _write
