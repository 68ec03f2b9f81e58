"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from marqlake.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    s = build_session(
        "marqlake-tests",
        master="local[4]",
        shuffle_partitions=8,
        conf={"spark.driver.memory": "4g", "spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp")},
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the test data")
    return odd


@pytest.fixture
def new_plans(spark):
    """The operators of the queries that ran since the test began."""
    store = spark._jsparkSession.sharedState().statusStore()

    def plans() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        found = store.executionsList()
        texts = {found.apply(k).executionId(): found.apply(k).physicalPlanDescription() for k in range(found.size())}
        # below the tree are its details, and with adaptive execution the first plan follows the final one
        return {number: text.split("\n\n")[0].split("== Initial Plan ==")[0] for number, text in texts.items()}

    before = plans()
    return lambda: [plan for number, plan in plans().items() if number not in before]


@pytest.fixture
def spilled(spark):
    """Makes every sort of more than 2,000 rows spill; call it for the bytes that did."""
    sc = spark.sparkContext
    store, conf = sc._jsc.sc().statusStore(), sc._jvm.org.apache.spark.SparkEnv.get().conf()
    threshold = "spark.shuffle.spill.numElementsForceSpillThreshold"

    def total() -> int:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        stages = store.stageList(None, False, False, sc._gateway.new_array(sc._jvm.double, 0), sc._jvm.java.util.ArrayList())
        return sum(stages.apply(k).memoryBytesSpilled() for k in range(stages.size()))

    before = total()
    conf.set(threshold, "2000")
    yield lambda: total() - before
    conf.remove(threshold)
