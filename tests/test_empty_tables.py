import pytest

from firmlake.queries.index import discover_queries


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("query", discover_queries().values())
def test_empty_input_returns_no_rows(results, query, tables):
    assert results[query, tables].result().num_rows == 0
