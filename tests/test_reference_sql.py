"""Every job with reference SQL returns exactly the rows the SQL states."""

import pytest

from costlens.plans import governance, loads, reference_sql, reports, shop
from tests.compare import assert_same_rows, duck

JOB_MODULES = (reports, shop, loads, governance)
SQL = reference_sql()


def _job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(name, spark, sf_dir, duck_con):
    result = _job(name)(spark, sf_dir)
    assert_same_rows(result, duck_con, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_rows(name, spark, data_dir):
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    odd = str(data_dir.parent / "odd") if (data_dir.parent / "odd").exists() else str(data_dir / "odd")
    assert_same_rows(_job(name)(spark, odd), duck(odd), SQL[name])


def test_reference_sql_is_not_vacuous(data_dir):
    """On the largest tables every statement returns rows, so no comparison passes emptily."""
    con = duck(str(data_dir / "sf0.1"))
    empty = [n for n, sql in SQL.items() if not con.sql(sql).limit(1).fetchall()]
    assert not empty, empty
