"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duckdb_over, rows_of_duck, rows_of_spark
from job_index import JOBS

from callboard.plans.reference_sql import REFERENCE_SQL

# The scorecard steps, also checked on the larger tables.
CORE = ("agent_sets", "agent_contacts", "agent_conversion", "agent_calling_hours", "agent_productivity",
        "agent_paid_hours", "agent_scorecard", "agent_scorecard_merged_aliases", "latest_lead_outcome",
        "call_log_duplicates", "timecard_blocks")


@pytest.fixture(scope="module")
def duck_tiny(tiny):
    return duckdb_over(tiny)


@pytest.fixture(scope="module")
def duck_small(small):
    return duckdb_over(small)


def test_every_sql_names_a_job():
    assert set(REFERENCE_SQL) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_sql_tiny(spark, tiny, duck_tiny, name):
    assert_same_rows(rows_of_spark(JOBS[name](spark, tiny)), rows_of_duck(duck_tiny, REFERENCE_SQL[name]))


@pytest.mark.parametrize("name", CORE)
def test_matches_sql_small(spark, small, duck_small, name):
    assert_same_rows(rows_of_spark(JOBS[name](spark, small)), rows_of_duck(duck_small, REFERENCE_SQL[name]))
