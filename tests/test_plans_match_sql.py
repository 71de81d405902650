"""Check each plan that has a reference SQL query against that query on sample, edge-case and empty data."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from starsift.cli import available_plans
from tests.helpers import assert_same_rows, sql


def _find_plans_with_sql():
    """Yield plans with their reference SQL, looked up by uppercased plan name in the sibling ``_sql`` module."""
    for name, plan in available_plans().items():
        if find_spec(f"{plan.__module__}_sql"):
            statement = getattr(
                import_module(f"{plan.__module__}_sql"), name.upper(), None
            )
            if statement:
                yield pytest.param(plan, statement, id=name)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(("plan", "statement"), list(_find_plans_with_sql()))
def test_plan_matches_reference_sql(spark, request, plan, statement, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(plan(spark, tables_dir), sql(tables_dir, statement))
