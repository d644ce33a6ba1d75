"""Run one named analysis from the command line.

    python -m topiclake <analysis> <root> [--out PATH] [--show N]

``root`` holds the forum tables as Parquet. With ``--out`` the result is
written as Parquet (replacing earlier output); otherwise the first ``--show``
rows are printed.
"""

from __future__ import annotations

import argparse

from topiclake.plans import queries
from topiclake.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="topiclake")
    parser.add_argument("analysis", help="name of a function in topiclake.plans.queries")
    parser.add_argument("root", help="folder holding posts, post_types and users as Parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session(f"topiclake-{args.analysis}")
    result = getattr(queries, args.analysis)(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
