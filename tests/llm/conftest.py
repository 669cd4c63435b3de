"""Generated corpus fixture for the query tests."""

import pytest

from tests.support import Tables, load_generated_tables


@pytest.fixture(scope="session")
def corpus() -> Tables:
    return load_generated_tables("sf0.01")
