"""Run one corpus job: `python -m linked_facets.llm JOB CORPUS OUTPUT`."""

import argparse
import inspect
from collections.abc import Sequence

from linked_facets.llm import jobs
from linked_facets.session import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        "linked_facets.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ == jobs.__name__ and not name.startswith("_"):
            command = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            command.add_argument("corpus", help="the folder with the corpus's tables")
            command.add_argument("output", help="a new folder for the result")
    options = parser.parse_args(argv)
    spark = session_builder(f"linked-facets {options.name}").getOrCreate()
    getattr(jobs, options.name)(spark, options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
