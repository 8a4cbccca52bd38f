"""Test that every query expressible in SQL returns the same rows as its reference SQL."""

import importlib
import pkgutil
from collections.abc import Callable

import pytest

from hearthcast import plans
from tests.support import assert_matches_sql, create_large_scale_session, running_ahead


def _collect_sql_statements() -> dict[Callable, str]:
    """Map each query function to the SQL constant of the same name in its sibling `_sql` module, if any."""
    sql_by_query = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module.name.endswith("_sql") and not module.name.endswith("shared_sql"):
            queries = vars(importlib.import_module(module.name.removesuffix("_sql")))
            for name, statement in vars(importlib.import_module(module.name)).items():
                if isinstance(statement, str) and callable(queries.get(name.lower())):
                    sql_by_query[queries[name.lower()]] = statement
    return sql_by_query


SQL_BY_QUERY = _collect_sql_statements()


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(spark, data_dir, odd):
    session = create_large_scale_session(spark) if data_dir == odd else spark
    with running_ahead(session, data_dir, SQL_BY_QUERY) as get_result:
        yield get_result


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(query, data_dir, result_of):
    assert_matches_sql(result_of(query), SQL_BY_QUERY[query], data_dir)
