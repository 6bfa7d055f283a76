import os
from pathlib import Path

import pytest

from signalflow.plans.lookups import BROADCAST_LIMIT_CONF
from signalflow.session import build_session, session_setting
from signalflow.sources.catalog import SCHEMAS, table_path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A half-hour offset with DST exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("signalflow-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    directory = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.read.schema(schema).parquet().write.parquet(table_path(directory, name))
    return directory


@pytest.fixture(scope="module", params=["sample_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark):
    """Run a test twice: with lookup tables broadcast, and with lookup broadcasting disabled."""
    with session_setting(
        spark, BROADCAST_LIMIT_CONF, 2**26 if request.param == "broadcast" else -1
    ):
        yield
