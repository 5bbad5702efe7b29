"""Check query results against the equivalent SQL statement, for every query that has one."""

import pytest

from boxframe.plans import monitoring, named_queries, sql
from tests.support import assert_matches_sql

CASES = [
    pytest.param(query, name, id=name)
    for name, query in named_queries().items()
    if name in sql.names()
] + [
    pytest.param(
        monitoring.metric_rollup_stream, "metric_rollup", id="metric_rollup_stream"
    ),
    pytest.param(
        monitoring.threshold_alarm_stream,
        "threshold_alarm",
        id="threshold_alarm_stream",
    ),
]


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_query_matches_sql_statement(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)
