import tempfile

import pytest


@pytest.fixture
def scratch_folder() -> str:
    return tempfile.mkdtemp(prefix="text-operators-")
