"""Every query with reference SQL returns the same rows as the SQL in DuckDB."""

from __future__ import annotations

import pytest

from cilex.plans import queries as Q
from cilex.plans import reference_sql
from cilex.streaming import queries as SQ
from tests.compare import duck_rows, same_rows
from tests.conftest import data_dir

NAMES = sorted(reference_sql.ORACLE_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    fn = getattr(Q, name, None) or getattr(SQ, name)
    got = fn(spark, folder).collect()
    want = duck_rows(folder, reference_sql.ORACLE_SQL[name])
    a, b = same_rows(got, want)
    assert len(a) == len(b), f"{name}: {len(a)} rows, reference {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{name}: first difference {diffs[0]!r}"[:3000]
