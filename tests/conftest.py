from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from citytrace.session import local_session

    scratch = tempfile.mkdtemp(prefix="citytrace-test-", dir="/tmp")
    s = local_session(
        cores=8,
        shuffle_partitions=8,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
        warehouse_dir=os.path.join(scratch, "warehouse"),
    )
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="citytrace-out-", dir="/tmp")
