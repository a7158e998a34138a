"""Command-line interface: ``python -m placegauge.llm QUERY DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from placegauge.llm import queries
from placegauge.session import create_session
from placegauge.storage.tables import write_parquet

QUERIES = (
    queries.judge_documents,
    queries.score_documents,
    queries.group_documents,
    queries.trim_documents,
    queries.scan_documents,
    queries.infill_documents,
    queries.audit_conversations,
    queries.round_trip_documents,
    queries.pack_documents,
    queries.shard_documents,
    queries.export_tokens,
    queries.archive_pages,
    queries.search_embeddings,
)

OPTIONS = {
    "out_dir": "folder for the files that the query writes",
    "tokenizer_dir": "folder of the vocabulary files; by default TOKENIZER_DIR",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="placegauge.llm", description="Run one query and show or save its rows."
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--save",
            help="new folder for the returned rows as Parquet; else some are shown",
        )
        for name in list(inspect.signature(query).parameters)[2:]:
            subparser.add_argument(f"--{name.replace('_', '-')}", help=OPTIONS[name])
    arguments = vars(parser.parse_args(argv))
    query = arguments.pop("query")
    save_path = arguments.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("placegauge").setLevel(logging.INFO)
    result_df = query(create_session(), **arguments)
    if save_path:
        write_parquet(result_df, save_path)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
