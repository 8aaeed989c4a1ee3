"""Run one named job and write its result.

    python -m shelfrank select_candidates /data/shelf /out/candidates
    python -m shelfrank --list

The session comes from ``spark-submit`` (or ``--master`` for a local run);
``spark.checkpoint.dir`` must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shelfrank.plans import candidates, ingest, models, ratings, renewal, requests

_MODULES = (ingest, ratings, requests, candidates, models, renewal)


def jobs() -> dict:
    """Every public job of the plan modules: functions taking (spark, data_dir)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shelfrank", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input Parquet tables")
    parser.add_argument("out", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--model-dir", default=None, help="where a training job saves its model")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.data_dir and args.out):
        parser.error("job, data_dir and out are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    from shelfrank.session import build_session

    spark = build_session(app_name=f"shelfrank-{args.job}", master=args.master)
    options = {}
    if args.model_dir:
        if "model_dir" not in inspect.signature(registry[args.job]).parameters:
            parser.error(f"{args.job} saves no model")
        options["model_dir"] = args.model_dir
    registry[args.job](spark, args.data_dir, **options).write.mode("errorifexists").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
