"""Command line: list the queries, run one over a folder of tables, or load from the code host.

    python -m repopulse list
    python -m repopulse run commit_velocity /data/repo-activity --rows 20
    python -m repopulse run quality_report /data/repo-activity --out /data/reports/quality
    python -m repopulse load /data/state --language python --repos 50 --pages 5 --url https://api.host.example

``load`` keeps the merged raw tables in its folder, so a scheduler only has to call it again.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from repopulse import queries
from repopulse.operators import merge, quality
from repopulse.plans import jobs, schedule
from repopulse.session import pin_utc
from repopulse.sources.fetch import HttpTransport


def load(spark: SparkSession, args: argparse.Namespace, transport_factory, now: dt.datetime, **fetching) -> int:
    """Fetch and apply one run; 1 if its batch was rejected or a check failed, which later runs don't suffer from."""
    run = {
        "run_id": args.run_id or int(f"{now:%Y%m%d%H%M}"), "started_at": now, "finished_at": None, "status": "running", "trigger": "command",
        "language": args.language, "num_repos": args.repos, "max_commit_pages": args.pages, "run_models": not args.no_models,
    }
    schedule.start(spark, args.state)
    try:
        schedule.load_run(spark, args.state, *jobs.land_run(spark, run, transport_factory, f"{args.state}/landing", **fetching))
    except (merge.BatchRejected, quality.QualityCheckFailed) as error:
        print(error, file=sys.stderr)
        return 1
    schedule.history(spark, args.state).orderBy("run_id").show(truncate=False)
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="repopulse", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the query names")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query", choices=queries.available())
    run.add_argument("folder", help="folder holding <table>.parquet for each table")
    run.add_argument("--rows", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--out", help="write the result as Parquet to this path instead of printing")
    loads = sub.add_parser("load", help="fetch one run from the code host and apply it to a lasting state")
    loads.add_argument("state", help="folder that keeps the raw tables and models between calls")
    loads.add_argument("--language", default="python", help="language to search for")
    loads.add_argument("--repos", type=int, default=50, help="repositories to load")
    loads.add_argument("--pages", type=int, default=5, help="pages of commits to read for each repository")
    loads.add_argument("--no-models", action="store_true", help="leave the models as they are")
    loads.add_argument("--run-id", type=int, help="number of the run, by default the present minute; give it again to resume a stopped run")
    loads.add_argument("--url", required=True, help="address of the API")
    loads.add_argument("--token-env", help="environment variable of the executors that holds the API token")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(queries.available()))
        return 0
    spark = SparkSession.builder.appName(f"repopulse-{args.command}").getOrCreate()
    pin_utc(spark)
    if args.command == "load":
        url, token_env = args.url, args.token_env
        return load(spark, args, lambda: HttpTransport(url, token_env), dt.datetime.now(dt.timezone.utc))
    df = getattr(queries, args.query)(spark, args.folder)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
