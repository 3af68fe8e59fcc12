import pytest

from riskloom.session import build_session
from tests.made_up import generate_edge_case_tables, make_sparse_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a large UTC offset to expose unintended time zone conversions.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def barren_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("barren"), make_sparse_tables())


@pytest.fixture
def many_tasks(spark):
    """Simulate large-scale execution: disable partition coalescing and auto-broadcast, and shrink Arrow batches."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
