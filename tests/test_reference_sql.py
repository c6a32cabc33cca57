"""Every query with reference SQL returns exactly the rows the SQL states (sf0.01 and the odd tables)."""

import pytest

from opsfold.plans import queries as q
from opsfold.plans.reference_sql import LITERAL_UNIFIED, ORACLES, UNIFIED
from tests.support import assert_same_rows, duckdb_for

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    import os

    from tests.conftest import data_root

    return os.path.join(data_root(), request.param)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, folder, name):
    con = duckdb_for(folder)
    assert_same_rows(getattr(q, name)(spark, folder), con, ORACLES[name])


@pytest.mark.parametrize("feed", sorted(UNIFIED))
def test_unify_matches_reference_sql(spark, folder, feed):
    con = duckdb_for(folder)
    loaded = getattr(q, f"unify_{feed}")(spark, folder)
    assert_same_rows(loaded, con, UNIFIED[feed])


@pytest.mark.parametrize("feed", sorted(LITERAL_UNIFIED))
def test_alternative_grain_matches_reference_sql(spark, folder, feed):
    con = duckdb_for(folder)
    assert_same_rows(getattr(q, f"literal_{feed}")(spark, folder), con, LITERAL_UNIFIED[feed])
