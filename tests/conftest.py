import os
import tempfile

import pytest

from shoplens.session import create_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shoplens-test-")
    session = create_session("local[8]", "shoplens-tests", shuffle_partitions=8,
                             checkpoint_dir=os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir(spark):
    return tempfile.mkdtemp(prefix="shoplens-out-")
