"""Run one job from the command line, for schedulers and ad-hoc use.

    python -m arenalog <job> <tables_dir> [--lake DIR] [--out PATH] [--show N] [--master URL]

``<job>`` is a name from ``arenalog.jobs`` without its ``run_`` prefix (``silver_refresh``,
``gold_refresh``, ``player_stats`` ...). The result is written as Parquet to ``--out`` (a
new folder) or its first rows are printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from arenalog import jobs
from arenalog.session import build_session


def job_names() -> list[str]:
    return sorted(n[len("run_"):] for n in dir(jobs) if n.startswith("run_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m arenalog", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding <table>.parquet source tables")
    parser.add_argument("--out", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--large-state", action="store_true",
                        help="keep streaming state in RocksDB")
    options = parser.add_argument_group("options of scheduled jobs")
    options.add_argument("--lake", dest="lake_dir", help="folder of the tables that runs share")
    options.add_argument("--run-date", help="landing date of new messages (yyyy-MM-dd)")
    options.add_argument("--run-ts", type=dt.datetime.fromisoformat, help="time of the ledger row (ISO, UTC)")
    options.add_argument("--servers", help="brokers to read from or publish to (needs the Kafka connector)")
    options.add_argument("--topic", help="topic on these brokers")
    args = parser.parse_args(argv)
    job = getattr(jobs, f"run_{args.job}")
    given = {name: getattr(args, name) for name in ("lake_dir", "run_date", "run_ts", "servers", "topic")
             if getattr(args, name)}
    if unknown := given.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    spark = build_session(f"arenalog-{args.job}", master=args.master,
                          large_state=args.large_state)
    result = job(spark, args.tables_dir, **given)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
