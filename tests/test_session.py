from __future__ import annotations

from threading import Barrier

import pytest

from skyledger.session import meanwhile


def test_background_task_runs_concurrently_with_block(spark):
    barrier = Barrier(2, timeout=30)
    with meanwhile(spark, barrier.wait):
        barrier.wait()


def test_background_task_exception_propagates(spark):
    with pytest.raises(ZeroDivisionError), meanwhile(spark, divmod, 1, 0):
        pass


def test_waits_for_background_task_when_block_raises(spark):
    counts = []
    with pytest.raises(KeyError), meanwhile(
        spark, lambda: counts.append(spark.range(5).count())
    ):
        raise KeyError
    assert counts == [5]
