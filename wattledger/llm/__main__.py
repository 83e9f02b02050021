"""Run one corpus operator on a folder of tables."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wattledger.llm.queries import QUERIES
from wattledger.session import build_session
from wattledger.sinks.tables import publish_table
from wattledger.workspace import scratch_space


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected operator, write its result as Parquet and remove its intermediate tables."""
    parser = argparse.ArgumentParser(prog="wattledger.llm", description=__doc__)
    parser.add_argument("operator", choices=QUERIES)
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output",
        required=True,
        help="folder in which the subfolder 'result' is replaced",
    )
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_space(spark):
        publish_table(
            QUERIES[options.operator](spark, options.data), options.output, "result"
        )


if __name__ == "__main__":
    main()
