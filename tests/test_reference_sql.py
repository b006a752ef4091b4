"""Each job with a plain-SQL statement of its result returns exactly that result."""

from __future__ import annotations

import pytest

from logvault.plans import archive
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_committed_start_matches_statement(spark, request, which):
    from logvault.plans.reference_sql import START_POSITION_COMMITTED_SQL

    tables_dir = request.getfixturevalue(which)
    out = archive.start_position(spark, tables_dir, start="committed")
    assert_same(out, tables_dir, START_POSITION_COMMITTED_SQL)
