"""Pytest fixtures for the Spark session and the cohorts used to test every query.

``TEST_COHORTS`` is a comma-separated list of cohorts. ``made-up``, ``made-up:<seed>`` and ``empty`` are generated at
test time; any other name refers to a directory under ``TEST_DATA_DIR``.
"""

import os
from pathlib import Path

import pytest

from commensa.session import build_local_session
from tests.support.cohort import Cohort
from tests.support.made_up import write_cohort


def pytest_generate_tests(metafunc):
    if "cohort" in metafunc.fixturenames:
        names = os.environ.get("TEST_COHORTS", "made-up,sf0.01").split(",")
        metafunc.parametrize("cohort", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # The tests run many tiny jobs, so the optimizing JIT compiler's overhead outweighs its benefit.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_local_session(4, memory="6g", settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cohort(request, tmp_path_factory):
    kind, _, seed = request.param.partition(":")
    if kind in ("made-up", "empty"):
        return Cohort(
            write_cohort(
                tmp_path_factory.mktemp("cohort"), int(seed or 7), empty=kind == "empty"
            )
        )
    return Cohort(Path(os.environ["TEST_DATA_DIR"]) / request.param)
