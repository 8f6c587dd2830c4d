"""Command line: ``python -m cellvet <command> ...``.

Commands:

* ``audit DATA_DIR CAMPAIGN_PATH RESULTS_DIR [--run-ms MS]`` audits one campaign, saves its
  result cells for the run and prints the report.
* ``audit-all DATA_DIR RESULTS_DIR [--run-ms MS]`` runs every campaign of every campaign folder.

``--campaigns DIR`` reads campaigns from a folder tree of files instead of ``campaign_docs``.
* ``job NAME DATA_DIR OUT_DIR`` runs one named job and writes its result as Parquet.
* ``list`` prints the job names.
"""

from __future__ import annotations

import argparse
import time

from pyspark.sql import SparkSession

from cellvet.jobs import JOBS
from cellvet.session import RECOMMENDED_CONF


def _session() -> SparkSession:
    b = SparkSession.builder.appName("cellvet")
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b.getOrCreate()


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="cellvet")
    sub = p.add_subparsers(dest="cmd", required=True)
    a = sub.add_parser("audit")
    a.add_argument("data_dir")
    a.add_argument("campaign")
    a.add_argument("results_dir")
    a.add_argument("--run-ms", type=int, default=None)
    a.add_argument("--campaigns", default=None, help="folder tree of campaign files (default: campaign_docs)")
    aa = sub.add_parser("audit-all")
    aa.add_argument("data_dir")
    aa.add_argument("results_dir")
    aa.add_argument("--run-ms", type=int, default=None)
    aa.add_argument("--campaigns", default=None, help="folder tree of campaign files (default: campaign_docs)")
    j = sub.add_parser("job")
    j.add_argument("name", choices=sorted(JOBS))
    j.add_argument("data_dir")
    j.add_argument("out_dir")
    sub.add_parser("list")
    args = p.parse_args(argv)
    if args.cmd == "list":
        for name in sorted(JOBS):
            print(name)
        return
    spark = _session()
    run_ms = getattr(args, "run_ms", None) or int(time.time() * 1000)
    if args.cmd == "audit":
        from cellvet.jobs.audits import run_audit

        run_audit(spark, args.data_dir, args.campaign, args.results_dir, run_ms, campaign_tree=args.campaigns)
    elif args.cmd == "audit-all":
        from cellvet.jobs.audits import run_campaign_directory

        outcomes = run_campaign_directory(spark, args.data_dir, args.results_dir, run_ms, campaign_tree=args.campaigns)
        for o in sorted(outcomes, key=lambda o: o.campaign):
            print(" ".join([f"{o.campaign}: {o.status}", *o.reasons]))
    else:
        JOBS[args.name](spark, args.data_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
