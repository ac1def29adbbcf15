"""Every query with reference SQL returns the rows DuckDB computes from the
same raw tables, on the small scale and on the odd copy."""

from __future__ import annotations

import pytest

from compare import diff, duck_rows, spark_rows
from meterflow.plans import jobs, stored, streamed
from meterflow.reference import reference_sql, reference_sql_names

MODULES = (jobs, stored, streamed)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(f"no job named {name}")


NAMES = reference_sql_names()


def test_every_reference_has_a_job():
    for name in NAMES:
        job(name)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference(spark, request, which, name):
    folder = request.getfixturevalue(which)
    df = job(name)(spark, folder)
    cols, expected = duck_rows(reference_sql(name), folder)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    problems = diff(spark_rows(df), expected)
    assert not problems, "\n".join(problems)
