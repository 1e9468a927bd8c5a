import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import edge_case_tables, boundary_value_tables
from tests.support import add_rows
from tillworks.session import LOCAL_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a shared SparkSession. Its time zone is far from UTC to expose time-zone-dependent code."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=LOCAL_SETTINGS)
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_root, tmp_path_factory) -> dict[str, Path]:
    """Map dataset names to directories: the three samples plus synthetic edge-case, boundary-value and empty data."""
    synthetic_datasets = {
        "awkward": edge_case_tables(),
        "extreme": boundary_value_tables(),
        "empty": {
            **edge_case_tables(),
            "order_lines": [],
            "order_csv_records": [],
            "order_line_feed": [],
        },
    }
    data_dirs = {
        name: Path(add_rows(tmp_path_factory.mktemp(name), **rows))
        for name, rows in synthetic_datasets.items()
    }
    return {
        **data_dirs,
        **{
            scale_factor: data_root / scale_factor
            for scale_factor in ("sf0.001", "sf0.01", "sf0.1")
        },
    }


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
