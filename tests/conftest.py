import os
import uuid
from pathlib import Path

import pytest

from loadwright.session import build_session
from tests.awkward import make_edge_case_tables
from tests.support import get_query_plan, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST, which must not affect naive timestamps."""
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            # The optimising JIT compiler costs more than it saves on thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.log.level": "FATAL",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write the small edge-case tables as three files each and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the query plan of each subsequent DataFrame write, including intermediate results."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget
    write_spy = property(
        lambda df: plans.append(get_query_plan(df)) or original_write(df)
    )
    monkeypatch.setattr(dataframe_cls, "write", write_spy)
    return plans
