"""Run one dataset job and store its result.

    python -m marquee JOB BASE_DIR OUTPUT [--format parquet|csv|json]
                      [--genre GENRE] [--top-n N] [--root FOLDER]
    spark-submit --py-files marquee.zip marquee/__main__.py JOB BASE_DIR OUTPUT

BASE_DIR holds raw_movies, raw_ratings and query_requests as Parquet; the
result of JOB (a function of marquee.plans.dataset_jobs) is written to
OUTPUT, overwriting it.  --genre and --top-n are arguments of the lookups;
--root names the folder where a job keeps its tables, so that merges and
streams go on where they stopped.  `python -m marquee --list` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from marquee.functions import format_genre_list
from marquee.plans import dataset_jobs
from marquee.session import configure
from marquee.sources import files


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(dataset_jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == dataset_jobs.__name__
                  and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marquee", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--genre", help="genre of a lookup")
    parser.add_argument("--top-n", type=int, help="number of titles of a lookup")
    parser.add_argument("--root", help="folder where the job keeps its tables")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.base_dir and args.output) or args.job not in job_names():
        parser.error("give a job name (see --list), a base folder and an output path")
    job = getattr(dataset_jobs, args.job)
    given = {name: value for name in ("genre", "top_n", "root") if (value := getattr(args, name)) is not None}
    if unknown := given.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    spark = configure(SparkSession.builder.appName(f"marquee-{args.job}").getOrCreate())
    result = job(spark, args.base_dir, **given)
    if args.format == "csv":
        # Lists are written as list text, as in the gold CSV.
        for field in result.schema.fields:
            if field.dataType.typeName() == "array":
                result = result.withColumn(field.name, format_genre_list(field.name))
        files.write_csv(result, args.output, result.columns)
    elif args.format == "json":
        files.write_json(result, args.output)
    else:
        files.write_parquet(result, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
