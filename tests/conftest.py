"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import shutil

import duckdb
import pytest

from feedtally.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    # The checkpoint folder comes from the Spark configuration; only when none
    # is configured does the package fall back to a private temporary folder.
    session = build_session("feedtally-tests", master="local[8]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    root = data_root()
    odd = os.path.join(root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    return odd


@pytest.fixture(scope="session")
def odd_dir_one_name(odd_dir, tmp_path_factory) -> str:
    """A copy of the odd tables whose province codes have one name each."""
    folder = str(tmp_path_factory.mktemp("odd"))
    for name in os.listdir(odd_dir):
        if name.endswith(".parquet") and name != "province_codes.parquet":
            shutil.copy(os.path.join(odd_dir, name), folder)
    duckdb.sql(f"SELECT code, min(province) AS province FROM read_parquet('{odd_dir}/province_codes.parquet')"
               " GROUP BY code HAVING min(province) IS NOT NULL").write_parquet(f"{folder}/province_codes.parquet")
    return folder
