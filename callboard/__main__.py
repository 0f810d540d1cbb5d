"""Command line: build the period scorecard and publish it.

    python -m callboard --feeds <folder of Parquet feeds> \\
        --start 2024-03-11 --end 2024-03-24 --out <shared folder>

On a cluster, ship the package with ``spark-submit --py-files callboard.zip
callboard/__main__.py`` and the same arguments.

or, from the raw CSV exports, ``--csv feed=path`` once per feed (call_log,
dial_counts, contact_counts, agent_states, timecard_lines and optionally
login_aliases, nickname_map). The report is written to
<out>/agent_scorecard_<start>_<end> (with --format csv, as CSV files to
<out>/agent_scorecard_csv_<start>_<end>), in place of an earlier report of the
same period; the path is printed. Call times in CSV exports are ISO unless
``--call-time-format`` names their pattern, such as 'MM/dd/yyyy HH:mm:ss'.
"""

from __future__ import annotations

import argparse

from callboard.functions.params import Period
from callboard.plans import jobs
from callboard.plans import scorecard as S
from callboard.session import build_session
from callboard.sources import sinks


def main(argv: list[str] | None = None) -> str:
    ap = argparse.ArgumentParser(prog="callboard", description="Per-agent scorecard for a period.")
    src = ap.add_mutually_exclusive_group(required=True)
    src.add_argument("--feeds", help="folder holding <feed>.parquet tables")
    src.add_argument("--csv", action="append", metavar="FEED=PATH", help="a raw CSV export of one feed")
    ap.add_argument("--call-time-format", metavar="PATTERN",
                    help="pattern of the call times in the CSV call log, e.g. 'MM/dd/yyyy HH:mm:ss' (ISO by default)")
    ap.add_argument("--start", required=True, help="first day, YYYY-MM-DD")
    ap.add_argument("--end", required=True, help="last day, YYYY-MM-DD")
    ap.add_argument("--out", required=True, help="folder to publish the report under")
    ap.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = ap.parse_args(argv)

    period = Period.of(args.start, args.end)
    spark = build_session()
    if args.feeds:
        feeds = jobs.scorecard_feeds(spark, args.feeds)
    else:
        paths = dict(item.split("=", 1) for item in args.csv)
        feeds = jobs.csv_scorecard_feeds(spark, paths, args.call_time_format)
    card = S.agent_scorecard(feeds, period)
    prefix = "agent_scorecard" if args.format == "parquet" else "agent_scorecard_csv"
    path = sinks.export_report(card, args.out, period, prefix, args.format)
    print(path)
    return path


if __name__ == "__main__":
    main()
