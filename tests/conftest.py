import os
import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from motorpool.session import TASK_ROWS_SETTING, build_session
from tests.support import get_query_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """The folder that holds the sample exports sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def side_by_side():
    """Run ``check(name)`` concurrently for all selected cases of a test, reporting each separately.

    Small Spark jobs spend most of their time waiting on stages, so this is several times faster.
    """
    futures = {}

    def run(request, check):
        if request.node not in futures:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(6) as pool:
                for case in cases:
                    futures[case] = pool.submit(check, case.callspec.params["name"])
        futures[request.node].result()

    return run


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def limit_task_rows(configure):
    """Lower the per-task row limit so small inputs exercise the code paths for very large groups."""
    return lambda max_rows: configure({TASK_ROWS_SETTING: max_rows})


@pytest.fixture
def nothing_is_small(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the query plan of every Parquet write in the test, including intermediate tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.fixture
def losing_executors(spark, configure):
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    finished = threading.Event()

    def drop_shuffle_outputs():
        # Cap the number of failures, or a slow machine might never make progress between them.
        for _ in range(24):
            if finished.wait(0.5):
                return
            tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    yield
    finished.set()
    thread.join()
