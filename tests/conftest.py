import os
from dataclasses import replace

import pytest
from pricewright.session import build_session


def data_folder() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "Set TEST_DATA_DIR to the folder that holds sf0.01", False
    )


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    """Path to input tables with a few hundred listings."""
    return f"{data_folder()}/sf0.001"


@pytest.fixture(scope="session")
def tables() -> str:
    """Path to input tables with enough listings to train a model."""
    return f"{data_folder()}/sf0.01"
