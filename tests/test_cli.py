"""The command-line launcher publishes the period scorecard."""

from __future__ import annotations

from compare import assert_same_rows, rows_of_spark

from callboard.__main__ import main
from callboard.plans import jobs


def test_publishes_the_scorecard(spark, tiny, tmp_path):
    path = main(["--feeds", tiny, "--start", "2024-03-11", "--end", "2024-03-24", "--out", str(tmp_path)])
    assert "agent_scorecard_2024-03-11_2024-03-24" in path
    assert_same_rows(rows_of_spark(spark.read.parquet(path)), rows_of_spark(jobs.agent_scorecard(spark, tiny)))


def test_second_report_takes_the_place_of_the_first(spark, tiny, tmp_path):
    args = ["--feeds", tiny, "--start", "2024-03-11", "--end", "2024-03-24", "--out", str(tmp_path),
            "--format", "csv"]
    want = jobs.agent_scorecard(spark, tiny)
    assert main(args) == main(args)
    back = spark.read.option("header", True).csv(main(args))
    assert back.count() == want.count() and back.columns == want.columns
