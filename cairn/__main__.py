"""Run one job from the command line and write its result as Parquet.

    python -m cairn list
    python -m cairn <job> <tables folder> <output folder> [--master local[8]]
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cairn.plans import approx, consolidate, core, curation, domains, entries, replay, storing, streams

MODULES = [core, entries, domains, consolidate, curation, approx, replay, storing, streams]


def jobs() -> dict:
    """Every public function of the job modules that takes (spark, base)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            returns = str(sig.return_annotation)
            if returns.startswith(("dict", "tuple", "None")):
                continue
            if params[:2] == ["spark", "base"] and all(
                    p.default is not inspect.Parameter.empty for p in inspect.signature(fn).parameters.values()
                    if p.name not in ("spark", "base")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cairn")
    parser.add_argument("job")
    parser.add_argument("base", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    table = jobs()
    if args.job == "list":
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.base or not args.out:
        parser.error("give a job name (see 'list'), the tables folder and an output folder")
    from cairn.session import build_session
    spark = build_session(args.master) if args.master else build_session()
    table[args.job](spark, args.base).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
