import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from tests.helpers import local_spark


@pytest.fixture(scope="session")
def spark():
    return local_spark()
