"""Apply one operator to the tables of a data folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pricetide.llm import queries
from pricetide.session import build_session

QUERIES = (
    queries.page_texts,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.personal_data_surrogates,
    queries.secret_findings,
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
    queries.packed_pieces,
    queries.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="pricetide.llm", description=__doc__)
    parser.add_argument("query", choices=list(queries_by_name))
    parser.add_argument(
        "--data", required=True, help="folder with each table as <name>.parquet"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf", nargs=2, action="append", default=[], metavar=("KEY", "VALUE")
    )
    args = parser.parse_args(argv)
    spark = build_session(args.master, dict(args.conf))
    queries_by_name[args.query](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
