from __future__ import annotations

import os

import pytest

from lauda.operators.joins import BROADCAST_BYTES
from lauda.session import build_session, create_literal_df
from lauda.sources.store import TableStore
from tests.odd_corpus import write_edge_case_corpus


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_corpus() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_corpus() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_edge_case_corpus(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def table(spark):
    """Return a DataFrame factory that defaults to the training pages schema."""

    def create_df(rows, schema="id long, body string, category long"):
        return create_literal_df(spark, list(rows), schema)

    return create_df


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "output"))


@pytest.fixture
def limit_broadcasts(spark):
    """Let a test lower the broadcast threshold to exercise the large-table code paths."""
    yield lambda limit: spark.conf.set(BROADCAST_BYTES, str(limit))
    spark.conf.unset(BROADCAST_BYTES)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so small inputs are partitioned like large tables."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
