"""Run a corpus job on a data directory: `python -m airtally.llm JOB DATA_DIR [--output FOLDER]`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from airtally.llm.jobs import JOBS
from airtally.session import get_spark_session
from airtally.sources import scratch


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m airtally.llm",
        epilog="\n".join(f"{name:24}{job.__doc__}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job")
    parser.add_argument("data_dir")
    parser.add_argument(
        "--output",
        help="a new folder for the whole result; without it, the first rows are shown",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_spark_session()
    with scratch.tidying(spark):
        result_df = jobs[args.job](spark, args.data_dir)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(truncate=40)


if __name__ == "__main__":
    main()
