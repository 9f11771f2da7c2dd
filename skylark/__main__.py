"""Run one job over a folder of tables and write its result as Parquet.

    python -m skylark english_word_count /data/tables /data/results/english_word_count
    python -m skylark --list

Streaming jobs over the topic and socket tables drain what is present and stop.  Settings such as
``spark.checkpoint.dir`` come from ``spark-submit`` / ``--conf`` as usual.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from skylark.plans import archive, events, features, files, posts, search, topics, trends
from skylark.session import build_session
from skylark.streaming import plans as streaming

MODULES = (posts, archive, events, features, files, search, topics, trends, streaming)


def jobs() -> dict[str, object]:
    """Public functions of the job modules taking (spark, tables_dir) and optional settings."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params[:2]]
            optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names == ["spark", "tables_dir"] and optional:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m skylark", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="folder for the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.tables_dir or not args.output:
        parser.error("give a known job, a tables folder and an output folder")
    spark = build_session(f"skylark-{args.job}")
    result = available[args.job](spark, args.tables_dir)
    result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
