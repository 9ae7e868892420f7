"""Run a named job from the command line and print or save its result.

    python -m tallyho list
    python -m tallyho run crosstab_report --data-dir /data/ir [--out /reports/x] [--format parquet]

``run`` builds a session (or joins the one ``spark-submit`` started), calls
the job with the data folder and writes the result to ``--out`` as Parquet
or CSV, or shows the first rows when no output is given.  Jobs that ask a
language model also need ``--model-url`` and ``--model``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tallyho.operators.models import HttpChatModel
from tallyho.plans import admissions, comments, exports, intake, labelling, preparation, requests, studies, survey
from tallyho.streaming import feeds

MODULES = [survey, studies, preparation, admissions, requests, exports, intake, comments, labelling, feeds]


def jobs(first: tuple[str, ...] = ("spark", "data_dir")) -> dict:
    """Every job: a public function of ``first`` in the plan modules, any
    further parameters having defaults."""
    out = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[len(first):])
            if tuple(names[:len(first)]) == first and rest_optional:
                out[name] = fn
    return out


def model_jobs() -> dict:
    """The jobs that ask a language model."""
    return jobs(("spark", "data_dir", "model"))


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tallyho")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data-dir", required=True, help="folder holding one Parquet dataset per table")
    run.add_argument("--out", help="where to write the result; shown on screen when absent")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run.add_argument("--master", help="Spark master for a local run (spark-submit sets its own)")
    run.add_argument("--model-url", help="chat endpoint (OpenAI-compatible) for the jobs that ask a language model")
    run.add_argument("--model", help="name of the model there")
    args = parser.parse_args(argv)

    table = jobs() | model_jobs()
    if args.command == "list":
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in table:
        print(f"unknown job {args.job!r}; see 'python -m tallyho list'", file=sys.stderr)
        return 2
    more = {}
    if args.job in model_jobs():
        if not (args.model_url and args.model):
            print(f"{args.job} asks a language model: give --model-url and --model", file=sys.stderr)
            return 2
        more["model"] = HttpChatModel(args.model_url, args.model)
    from tallyho.session import build_session
    spark = build_session(args.master) if args.master else build_session()
    result = table[args.job](spark, args.data_dir, **more)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", "true").option("escape", '"').csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
