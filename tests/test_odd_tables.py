"""The jobs over the small tables with nulls, repeated rows and repeated keys.

Jobs that read timecard blocks must stop on a block with two totals lines,
which these tables contain; every other job must return the rows of its
reference SQL.
"""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duckdb_over, rows_of_duck, rows_of_spark
from job_index import JOBS
from pyspark.errors import PySparkException

from callboard.plans.reference_sql import REFERENCE_SQL

# Jobs whose result depends on each block's single totals line.
NEEDS_ONE_TOTAL = {
    "agent_paid_hours", "agent_scorecard", "agent_scorecard_merged_aliases", "agent_scorecard_percent_text",
    "agent_scorecard_period_hours", "scorecard_totals", "timecard_only_employees", "export_scorecard",
    "timecard_blocks", "paid_hours_by_file", "streaming_scorecard", "agent_scorecard_matched_names",
    "paid_vs_logged_hours",
}


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duckdb_over(odd)


@pytest.mark.parametrize("name", sorted(set(REFERENCE_SQL) - NEEDS_ONE_TOTAL))
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, name):
    assert_same_rows(rows_of_spark(JOBS[name](spark, odd)), rows_of_duck(duck_odd, REFERENCE_SQL[name]))


@pytest.mark.parametrize("name", sorted(NEEDS_ONE_TOTAL))
def test_stops_on_a_block_with_two_totals(spark, odd, name):
    with pytest.raises(PySparkException, match="totals lines"):
        JOBS[name](spark, odd).collect()
