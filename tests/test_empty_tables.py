"""Every query must handle empty input tables, since a new installation has no data."""

import pytest

from boxframe.plans import named_queries
from tests.support import write_tables


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", named_queries())
def test_query_returns_no_rows(spark, empty_dir, name):
    assert named_queries()[name](spark, empty_dir).collect() == []
