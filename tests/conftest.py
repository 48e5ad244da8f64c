import os
from pathlib import Path

import pytest

from marketloom.runtime.session import build_session
from tests.odd_warehouse import write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def warehouse(request, spark, data_root, tmp_path_factory) -> str:
    """Return a directory containing all tables, with sample data, edge-case rows or no rows."""
    if request.param == "sample":
        return str(data_root / "sf0.01")
    return write_warehouse(
        tmp_path_factory.mktemp(request.param),
        seed=1 if request.param == "odd" else None,
    )


@pytest.fixture
def place(tmp_path):
    """Return a function that builds temporary paths for a test's tables and reports."""
    return lambda name: str(tmp_path / name)
