"""Run one corpus job on a folder of tables and write its result to a new Parquet folder."""

import argparse
import inspect
from collections.abc import Sequence

from lullcast.llm import queries
from lullcast.llm.documents import limit_arrow_batch_size
from lullcast.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="python -m lullcast.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--tables", required=True, help="folder of <name>.parquet tables"
    )
    parser.add_argument("--out", required=True, help="folder that does not exist yet")
    args = parser.parse_args(argv)
    spark = build_session(f"lullcast-{args.job}")
    with limit_arrow_batch_size(spark):
        JOBS[args.job](spark, args.tables).write.parquet(args.out)


if __name__ == "__main__":
    main()
