import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from grainline.sources import files

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # The tests run many small, similar jobs, so query planning and codegen dominate the runtime.
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large, fractional-hour UTC offset to expose any dependence on local time.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="module")
def pool():
    """Provide a thread pool for concurrent queries, since one query on a small table leaves most cores idle."""
    with ThreadPoolExecutor(4) as executor:
        yield executor
        executor.shutdown(cancel_futures=True)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def stop_before(monkeypatch):
    """Provide a context manager that simulates a crash just before a write to a path containing a given substring.

    The test fails if the block does not raise the injected error.
    """

    @contextmanager
    def inject_write_failure(path_substring: str):
        original_write = files.write_bytes

        def write_or_fail(spark, path, *args, **kwargs):
            if path_substring in path:
                raise InterruptedError("stopped for the test")
            original_write(spark, path, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(files, "write_bytes", write_or_fail)
            yield

    return inject_write_failure
