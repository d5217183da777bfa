"""Runs one corpus query and writes its result: ``python -m giftloom.llm QUERY --data FOLDER --output FOLDER``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from giftloom.llm import queries
from giftloom.runtime import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.url_verdicts,
        queries.archived_pages,
        queries.toxic_documents,
        queries.language_scores,
        queries.deduplicated_lines,
        queries.near_duplicate_texts,
        queries.near_duplicate_vectors,
        queries.nearest_vectors,
        queries.piece_round_trip,
        queries.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="giftloom.llm", description="Corpus preparation on Spark."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds the input tables as NAME.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
