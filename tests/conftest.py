from __future__ import annotations

import os
import uuid
from functools import partial

import pytest

from tarnwell import Lake, build_session
from tarnwell.operators.skew import HOT_KEY_ROWS_SETTING
from tarnwell.sources.literals import literal_rows
from tests.settings import session_setting


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Use a time zone with DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return a function that maps a scale factor to the directory of the bank datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], f"sf{scale}")


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that creates a DataFrame from rows and a schema."""
    return partial(literal_rows, spark)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"), "test", "parquet", uuid.uuid4().hex)


@pytest.fixture(params=[40, 10**9], ids=["hot keys split", "no key split"])
def either_route(spark, request):
    """Run a test twice: with a hot-key threshold of 40 rows, and with a threshold no key reaches."""
    with session_setting(spark, HOT_KEY_ROWS_SETTING, str(request.param)):
        yield
