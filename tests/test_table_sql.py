"""Playlist and grid tidy-ups agree row for row with DuckDB statements."""

import pytest

from casascope.plans import oracle as sql
from casascope.plans import table_jobs as Tj
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("name", ["project_video_metadata", "promote_header"])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_duckdb(spark, request, name, which):
    base = request.getfixturevalue(which)
    assert_same_rows(getattr(Tj, name)(spark, base), base, sql.statement(name))
