"""The command line of the corpus jobs."""

import argparse
import inspect
from collections.abc import Sequence

from chaindesk.llm import jobs
from chaindesk.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chaindesk.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if it does not come from spark-submit"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(name, help=inspect.getdoc(job))
        job_parser.add_argument(
            "--data", required=True, help="folder of the corpus tables"
        )
        job_parser.add_argument(
            "--save",
            help="new folder for the whole result; without it, the first rows are shown",
        )
        if "out_dir" in inspect.signature(job).parameters:
            job_parser.add_argument(
                "--out", help="new folder for the files that the job writes"
            )
    args = parser.parse_args(argv)

    job_kwargs = {"out_dir": args.out} if "out" in args else {}
    result_df = JOBS[args.job](build_session(args.master), args.data, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
