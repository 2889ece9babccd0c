"""Run one job from the command line and store its result as Parquet.

    spark-submit --py-files domlake.zip domlake/cli.py region_extremes /data/register /out/region_extremes
    spark-submit --py-files domlake.zip domlake/cli.py daily_building_load /data/register /out/daily --date 2026-12-09

    spark-submit --py-files domlake.zip domlake/cli.py daily /data/inbox /data/lake --date 2026-12-09

``daily`` is the run to schedule: it takes a folder of ZIP files
(``yyyyMMdd/<name>.zip``), lands and stages the day in the lake and appends it
to the mart in ``<lake>/mart``.  Every other job takes the folder holding the register tables (house_snapshots,
house_archives, house_mart as Parquet); jobs about one day accept
``--date``.  The session is the one spark-submit configures; jobs that
write intermediate files use ``spark.checkpoint.dir``.
"""

import argparse
import inspect

from pyspark.sql import SparkSession

from domlake.plans import daily, ingest_jobs, load_jobs, quality_jobs, report_jobs, scalar_jobs
from domlake.sources.archives import read_inbox

MODULES = (report_jobs, scalar_jobs, quality_jobs, ingest_jobs, load_jobs)


def jobs() -> dict:
    """Every job function, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables"]:
                found[name] = fn
    return found


def daily_run(spark: SparkSession, inbox: str, lake: str, run_date: str) -> None:
    """Load one day's archives from the folder ``inbox`` into the lake and its mart."""
    out = daily.run_daily(spark, read_inbox(spark, inbox), lake, f"{lake}/mart", run_date, f"{lake}/runs/{run_date}")
    out["top_buildings"].write.mode("overwrite").parquet(f"{lake}/runs/{run_date}/top_buildings")


def main(argv=None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(description="Run a register job and write its result as Parquet.")
    parser.add_argument("job", choices=["daily", *sorted(available)])
    parser.add_argument("tables", help="folder holding the register tables; for daily, the inbox")
    parser.add_argument("output", help="where to write the result (Parquet, replaced); for daily, the lake")
    parser.add_argument("--date", help="snapshot or load day (yyyy-mm-dd) for one-day jobs")
    args = parser.parse_args(argv)

    if args.job == "daily":
        if not args.date:
            parser.error("daily needs --date")
        daily_run(SparkSession.builder.appName("domlake-daily").getOrCreate(), args.tables, args.output, args.date)
        return
    fn = available[args.job]
    kwargs = {}
    if args.date:
        if "run_date" not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} does not take --date")
        kwargs["run_date"] = args.date
    spark = SparkSession.builder.appName(f"domlake-{args.job}").getOrCreate()
    fn(spark, args.tables, **kwargs).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
