from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rowferry.operators import joins
from tests.awkward_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST to expose time zone dependencies."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "catalog"))
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return the directories of the sample, edge-case and empty sales datasets, keyed by name."""
    data_dirs = {"sample": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")}
    for name in ("awkward", "empty"):
        data_dir = tmp_path_factory.mktemp(name)
        write_edge_case_tables(data_dir, seed=1, empty=name == "empty")
        data_dirs[name] = str(data_dir)
    return data_dirs


@pytest.fixture(params=["small", "large"])
def small_and_large(request, monkeypatch):
    """Run a test twice: as a small batch, and as a batch above the broadcast threshold."""
    if request.param == "large":
        monkeypatch.setattr(joins, "MOST_BROADCAST_ROWS", 0)
