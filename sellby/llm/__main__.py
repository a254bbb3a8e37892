"""Run one corpus query on a folder of tables, and save its rows as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from sellby.llm.queries import QUERIES
from sellby.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "python -m sellby.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:25}{query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=QUERIES, metavar="QUERY")
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument("--out", required=True, help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
