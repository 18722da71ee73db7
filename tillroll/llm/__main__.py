"""The command line of the training-data jobs: python -m tillroll.llm JOB TABLES OUTPUT."""

import argparse

from tillroll.llm.queries import JOBS
from tillroll.runtime import build_session


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tillroll.llm",
        epilog="\n".join(f"{name:27}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default that of the Spark configuration"
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB", help="one of those below")
    parser.add_argument("tables", help="folder of the input tables")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args()
    JOBS[args.job](build_session(args.master), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
