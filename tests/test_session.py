import threading
import time

import pytest

from prepmill.session import run_concurrently
from prepmill.workspace import scratch_path, scratch_scope


def test_actions_run_concurrently_and_share_scratch_scope(spark):
    barrier = threading.Barrier(2, timeout=30)

    def get_scratch_dir() -> str:
        return scratch_path(spark, "table").rpartition("/")[0]

    def wait_and_get_dir() -> str:
        barrier.wait()
        return get_scratch_dir()

    with scratch_scope(spark):
        assert run_concurrently(
            spark, wait_and_get_dir, wait_and_get_dir, spark.range(3).count
        ) == [get_scratch_dir(), get_scratch_dir(), 3]


def test_error_is_raised_after_other_actions_finish(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: finished.append(time.sleep(0.2)))
    assert finished
