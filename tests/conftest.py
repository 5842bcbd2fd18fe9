import os
from pathlib import Path

import pytest

from roadrisk.session import build_session
from roadrisk.sinks.warehouse import Warehouse
from tests.made_up_land import write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_dir(name):
    path = Path(os.environ["TEST_DATA_DIR"], name)
    if name == "odd" and not path.exists():
        pytest.skip("no odd copy of the tables")
    return str(path)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    """Run against the standard tables and, if available, a copy with extra nulls and duplicates."""
    return get_test_data_dir(request.param)


@pytest.fixture(scope="module", params=["made up", "sf0.01", "odd"])
def land_dir(request, tmp_path_factory):
    """Run against the ``data_dir`` datasets and a small synthetic spatial dataset."""
    if request.param == "made up":
        return write_tables(tmp_path_factory.mktemp("land"))
    return get_test_data_dir(request.param)


@pytest.fixture(scope="session")
def small_data_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, setting):
    """Run a test twice, with automatic broadcast joins enabled and disabled."""
    if request.param == "shuffle":
        setting("spark.sql.autoBroadcastJoinThreshold", "-1")
