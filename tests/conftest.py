"""Fixtures shared by all tests."""

import os
from concurrent.futures import ThreadPoolExecutor, wait
from functools import cache
from pathlib import Path

import pandas as pd
import pytest

from spendscape.queries.listing import all_queries
from spendscape.session import start_session
from spendscape.sources.catalog import Catalog
from spendscape.sources.workspace import Workspace
from tests.awkward_tables import write_edge_case_tables
from tests.support import assert_scalable_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Allow two attempts per task to simulate task retries on a cluster.
    session = start_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, sample_root):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir, settings_from=sample_root / "sf0.001")
    return str(output_dir)


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request, sample_root, awkward_dir):
    return str(sample_root / "sf0.01") if request.param == "sample" else awkward_dir


@pytest.fixture(scope="session")
def query_result(request, spark, data_dir):
    """Return a function that runs a built-in query by name and caches its result.

    A single query on small tables uses few cores, so when many tests are selected, all queries
    run concurrently to warm the cache. A query that fails then is rerun and fails in its own test.
    """

    @cache
    def run_query(name):
        df = all_queries()[name](spark, data_dir)
        assert_scalable_plan(df)
        return df.toArrow()

    query_tests = [
        test for test in request.session.items if "query_result" in test.fixturenames
    ]
    if len(query_tests) > len(all_queries()):
        with ThreadPoolExecutor(6) as pool:
            wait(pool.submit(run_query, name) for name in all_queries())
    return run_query


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir):
    return Catalog(spark, awkward_dir)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def export_lines(awkward_dir):
    """Return the lines of the edge-case CSV export, sorted by line number."""
    return pd.read_parquet(f"{awkward_dir}/card_csv_lines.parquet").sort_values(
        "line_no"
    )


@pytest.fixture(scope="session")
def export_dir(tmp_path_factory, export_lines):
    """Write the edge-case export as CSV files and return their directory."""
    output_dir = tmp_path_factory.mktemp("export")
    for file_name, lines in export_lines.groupby("file_name"):
        (output_dir / file_name).write_text(
            "\n".join(lines.line_text) + "\n", encoding="utf-8"
        )
    return str(output_dir)
