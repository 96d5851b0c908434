"""Shared pytest fixtures for the Spark session and the input table directories."""

import functools
import os
from pathlib import Path

import pytest

from shelfrank.session import build_session
from shelfrank.sources.schemas import INPUT_SCHEMAS
from tests import awkward
from tests.support import write_tables

SAMPLE_SCALE_FACTOR = "sf0.01"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward",
        help="comma-separated inputs to compare on: awkward, awkward<seed>, single, empty or a folder in TEST_DATA_DIR",
    )
    parser.addoption(
        "--spark-conf",
        action="append",
        default=[],
        help="a further session setting, as key=value",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables").split(",")
        if (
            metafunc.definition.get_closest_marker("also_on_sample")
            and SAMPLE_SCALE_FACTOR not in dataset_names
        ):
            dataset_names.append(SAMPLE_SCALE_FACTOR)
        metafunc.parametrize("tables", dataset_names, indirect=True)


@pytest.fixture(scope="session")
def spark(pytestconfig, tmp_path_factory):
    # Use a time zone far from UTC to expose expressions that depend on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # The suite's many tiny jobs run fastest in a small JVM with limited JIT optimization.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseSerialGC -Xmn128m"
        ),
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    settings.update(
        setting.split("=", 1) for setting in pytestconfig.getoption("spark_conf")
    )
    session = build_session("local[2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def input_folder(tmp_path_factory):
    @functools.cache
    def get_dataset_path(name):
        if name.startswith("awkward"):
            rows_by_table = awkward.tables(
                int(name.removeprefix("awkward") or awkward.SEED)
            )
        elif name == "single":
            rows_by_table = awkward.make_single_product_tables()
        elif name == "empty":
            rows_by_table = dict.fromkeys(INPUT_SCHEMAS, ())
        else:
            return str(Path(os.environ["TEST_DATA_DIR"], name))
        return write_tables(tmp_path_factory.mktemp(name), **rows_by_table)

    return get_dataset_path


@pytest.fixture
def awkward_tables(input_folder):
    return input_folder("awkward")


@pytest.fixture
def sample_tables(input_folder):
    return input_folder(SAMPLE_SCALE_FACTOR)


@pytest.fixture
def tables(request, input_folder):
    return input_folder(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def spread_out(configure):
    """Simulate large inputs by disabling shuffle partition coalescing and automatic broadcast joins."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def plan(capsys):
    """Return a function that captures a DataFrame's physical plan as text."""

    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain
