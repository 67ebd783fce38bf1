"""Run a scheduled job: ``python -m shelfpulse <job> <tables_dir> [out_dir]``.

Meant for ``spark-submit``; the session comes from the submit settings.
Jobs: catalog, ingest, counts, ranking, live, dashboard, weekly, followup, gaps, relevance.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from shelfpulse.plans import jobs, mentions, weekly

JOBS = {
    "catalog": jobs.catalog_job,
    "ingest": jobs.metadata_ingest_job,
    "counts": jobs.count_job,
    "ranking": jobs.ranking_job,
    "live": jobs.live_update_job,
    "dashboard": jobs.dashboard_job,
    "weekly": weekly.weekly_batch_runs,
    "followup": weekly.count_followup_job,
    "gaps": weekly.catalog_gap_job,
    "relevance": mentions.relevance_model_job,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfpulse", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding one Parquet table per input")
    parser.add_argument("out_dir", nargs="?", default=None,
                        help="output folder (default: a new folder under spark.checkpoint.dir)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"shelfpulse-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir, args.out_dir)
    print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
