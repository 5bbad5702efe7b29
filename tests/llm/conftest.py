"""Edge-case and empty DataFrame fixtures that every operator must handle."""

import pytest

from tests.llm.corpus import make_documents_df, edge_case_rows, with_conflicting_columns


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(make_documents_df(spark, edge_case_rows()))


@pytest.fixture
def no_docs(spark):
    return make_documents_df(spark, [])
