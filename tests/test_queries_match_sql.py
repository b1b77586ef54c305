"""Every query with a reference SQL statement returns the same result as that statement."""

import importlib
import pkgutil

import pytest

import pointlab.queries
from tests.compare import assert_matches_sql

# A fit requires points, so these queries raise an error on empty input.
QUERIES_REQUIRING_POINTS = {"seed_clusters"}


def _collect_query_sql_pairs() -> dict[str, tuple]:
    """Pair each query function with the matching uppercase constant in its companion `_sql` module."""
    pairs = {}
    for module in pkgutil.iter_modules(pointlab.queries.__path__, "pointlab.queries."):
        if not module.name.endswith("_sql"):
            statements = vars(importlib.import_module(f"{module.name}_sql"))
            for name, query in vars(importlib.import_module(module.name)).items():
                if (
                    getattr(query, "__module__", None) == module.name
                    and name[0] != "_"
                    and name.upper() in statements
                ):
                    pairs[name] = query, statements[name.upper()]
    return pairs


QUERY_SQL_PAIRS = _collect_query_sql_pairs()


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_query_matches_reference_sql(spark, data_dir, name):
    query, sql = QUERY_SQL_PAIRS[name]
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize(
    "name", [name for name in QUERY_SQL_PAIRS if name not in QUERIES_REQUIRING_POINTS]
)
def test_query_handles_empty_tables(spark, empty_dir, name):
    query, sql = QUERY_SQL_PAIRS[name]
    assert_matches_sql(query(spark, empty_dir), empty_dir, sql)
