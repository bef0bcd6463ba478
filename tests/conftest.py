import os
import tempfile

import pytest

from ordercraft.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ordercraft-tests-", dir="/tmp")
    session = build_session("local[4]", app="ordercraft-tests", shuffle_partitions=4,
                            checkpoint_dir=os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ordercraft-case-", dir="/tmp")
