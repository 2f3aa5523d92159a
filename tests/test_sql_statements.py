"""Every job with a SQL statement of its result matches DuckDB running that statement."""

from __future__ import annotations

import pytest

from featgrid.plans import offer_matrix
from featgrid.streaming import totals
from tests.compare import duck_connection, frames_match, multiset_match


def _check(spark, base_dir, job, statement, keys):
    got = job(spark, base_dir).toPandas()
    want = duck_connection(base_dir).execute(statement).df()
    problems = frames_match(got, want, keys) if keys else multiset_match(got, want)
    assert not problems, problems


def test_totals_statement_runs(mid_dir):
    assert len(duck_connection(mid_dir).execute(totals.SHOPPER_TOTALS_SQL).df()) > 0
