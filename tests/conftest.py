from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from riskloom.session import build_session
from riskloom.sources.files import Files
from tests import made_up

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "1500m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "20",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    """Path to the dataset with 300 applicants."""
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Path to the dataset with 3,000 applicants, enough to train a model."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    """Path to the dataset with 30,000 applicants."""
    return _get_test_data_dir("sf0.1")


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def one_sided_data(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("one_sided"), made_up.make_single_class_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"), made_up.make_empty_tables()
    )


@pytest.fixture
def workspace(tmp_path) -> str:
    return str(tmp_path / "workspace")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    configure(made_up.LARGE_DATA_SETTINGS)


@pytest.fixture
def stopped_at():
    """Provide a context manager that fails a job just before its `nth` commit to a table."""

    @contextmanager
    def inject_failure(table: str, nth: int = 1):
        original_publish = Files.publish_text
        commit_paths = []

        def publish_or_fail(files: Files, path: str, text: str) -> None:
            if f"/{table}/_versions/" in path:
                commit_paths.append(path)
                if len(commit_paths) == nth:
                    raise RuntimeError("stopped by the test")
            original_publish(files, path, text)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Files, "publish_text", publish_or_fail)
            with pytest.raises(Exception, match="stopped by the test"):
                yield

    return inject_failure
