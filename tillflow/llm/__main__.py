"""Run one corpus plan over a data folder, and save its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillflow.llm import plans
from tillflow.plans.catalog import get_module_plans
from tillflow.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the plan named on the command line. Exceptions propagate to the caller."""
    available_plans = get_module_plans(plans)
    parser = argparse.ArgumentParser(prog="python -m tillflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="plan", required=True, metavar="plan")
    for name, plan in available_plans.items():
        subparser = subparsers.add_parser(name, help=plan.__doc__.replace("%", "%%"))
        subparser.add_argument(
            "--data", required=True, help="the folder with documents and labels"
        )
        subparser.add_argument("--output", required=True, help="a new Parquet folder")
    args = parser.parse_args(argv)
    available_plans[args.plan](spark or build_session(), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
