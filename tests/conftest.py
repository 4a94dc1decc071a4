import os
import sys
from pathlib import Path

import pytest

from cupel import Warehouse, build_session

# The tests run thousands of tiny jobs that do not benefit from high parallelism, and Hadoop spawns
# a process for every file they write.
JVM_OPTIONS = "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
if sys.platform == "linux":
    JVM_OPTIONS += " -Djdk.lang.Process.launchMechanism=vfork"
SETTINGS = {
    "spark.default.parallelism": "3",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": JVM_OPTIONS,
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the raw tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def source_dir(request, data_root) -> str:
    """Parametrize over the standard dataset and a copy with extra nulls and duplicates."""
    if request.param == "odd" and not (data_root / "odd").is_dir():
        pytest.skip("there is no odd copy of the tables")
    return str(data_root / request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
