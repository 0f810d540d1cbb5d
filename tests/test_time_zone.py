"""Period filters must not depend on the time zone of the machine that runs the job."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
import sys
from callboard.plans import call_log_jobs as J
from callboard.session import build_session
spark = build_session(master="local[2]", conf={"spark.sql.shuffle.partitions": "4"})
for job in (J.calls_in_period_job, J.late_sets_by_agent_job):
    rows = job(spark, sys.argv[1])
    print("ROWS", rows.count(), rows.selectExpr("sum(cast(xxhash64(*) as decimal(38,0)))").first()[0])
"""


def test_periods_are_the_same_in_every_zone(tiny):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    found = []
    for zone in ("UTC", "America/New_York"):
        done = subprocess.run([sys.executable, "-c", SCRIPT, tiny], cwd=root, capture_output=True, text=True, timeout=300,
                              env={**os.environ, "TZ": zone, "PYTHONPATH": root})
        found.append([line for line in done.stdout.splitlines() if line.startswith("ROWS")])
    assert len(found[0]) == 2 and found[0] == found[1]
