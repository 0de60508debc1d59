import os
from pathlib import Path

import pytest

from orderlake.session import build_session
from orderlake.sources.warehouse import Warehouse
from tests.made_up_tables import make_edge_case_tables, write_tables
from tests.support import LARGE_TABLE_SETTINGS, SESSION_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            **SESSION_SETTINGS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Return a session that treats every table as too large to broadcast."""
    session = spark.newSession()
    for key, value in LARGE_TABLE_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def tiny() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def source_of(tmp_path_factory, tiny):
    """Return a factory that writes a source folder from rows keyed by table name. Omitted tables are created empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("source"), tiny, rows_by_table
    )


@pytest.fixture(scope="session")
def awkward(source_of) -> str:
    return source_of(**make_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def awkward_earlier(source_of):
    """Return a factory for an earlier state of the edge-case source.

    Every third row of the given tables has not arrived yet, regardless of its timestamp.
    """

    def make_partial_source(*tables: str) -> str:
        rows_by_table = make_edge_case_tables(seed=1)
        for table in tables:
            del rows_by_table[table][::3]
        return source_of(**rows_by_table)

    return make_partial_source


@pytest.fixture(scope="session")
def empty(source_of) -> str:
    return source_of()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
