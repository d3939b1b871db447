import os
from pathlib import Path

import pytest

from prepmill.operators.sizing import MAX_BROADCAST_BYTES_CONF
from prepmill.session import build_session
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import Tables


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        help="the folder in TEST_DATA_DIR to test on; by default odd, or else sf0.01",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        # Small tables should still span several partitions, as large ones do.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256b",
    }
    session = build_session("local[*, 2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data(request, samples, tmp_path_factory) -> Tables:
    """Return the sample tables extended with handwritten edge-case rows."""
    sample_name = request.config.getoption("--sample", None) or (
        "odd" if (samples / "odd").exists() else "sf0.01"
    )
    return Tables(samples / sample_name).extended(
        tmp_path_factory.mktemp("tables"), EDGE_CASE_ROWS
    )


@pytest.fixture
def setting(spark):
    """Yield a function that overrides session config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["broadcast", "too large to broadcast"])
def either_size(request, setting):
    """Runs a test as it is, and again with every table counting as too large to broadcast."""
    if request.param != "broadcast":
        setting(MAX_BROADCAST_BYTES_CONF, "0")
        setting("spark.sql.autoBroadcastJoinThreshold", "-1")
