import os
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow.parquet as pq
import pytest

from portalyard.session import build_session
from portalyard.sources.inputs import INPUT_SCHEMAS
from portalyard.sources.store import Store
from tests.odd_rows import SCHEMAS, generate_edge_case_tables, write_tables
from tests.sessions import with_strategies_for_huge_tables


@dataclass
class Data:
    """A test data directory and its tables, loaded as lists of dicts."""

    folder: str
    tables: dict

    def __repr__(self):
        return self.folder


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _load_sample_data(name):
    data_dir = data_folder(name)
    return Data(
        data_dir,
        {
            table: pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
            for table in SCHEMAS
        },
    )


def _write_test_data(tables, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("data"))
    write_tables(tables, data_dir)
    return Data(data_dir, tables)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.crossJoin.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    return _load_sample_data("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return _load_sample_data("sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return _write_test_data(generate_edge_case_tables(seed=1), tmp_path_factory)


@pytest.fixture(scope="session")
def other_odd(tmp_path_factory):
    return _write_test_data(generate_edge_case_tables(seed=2), tmp_path_factory)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return _write_test_data({table: [] for table in SCHEMAS}, tmp_path_factory)


@pytest.fixture
def table(spark):
    """Return a factory that builds an input table's DataFrame from row dicts."""
    return lambda name, rows: spark.createDataFrame(rows, INPUT_SCHEMAS[name])


@pytest.fixture
def as_if_huge(spark):
    with with_strategies_for_huge_tables(spark):
        yield


@pytest.fixture
def stop_at_commit():
    """Return a context manager that interrupts a job just before it commits the given version."""

    @contextmanager
    def interrupt_before_commit(version):
        original_commit = Store.commit

        def commit_or_interrupt(store):
            if store.version + 1 == version:
                raise InterruptedError
            original_commit(store)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Store, "commit", commit_or_interrupt)
            yield

    return interrupt_before_commit
