"""Run one query from the shell.

    python -m wardrobe plans.profile.split_counts /path/to/tables
    python -m wardrobe plans.evaluation.evaluate /path/to/tables model_id=2 --out /tmp/eval.parquet
"""

from __future__ import annotations

import argparse
import ast
import importlib

from wardrobe.session import local_session


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m wardrobe", description="Run one wardrobe query.")
    parser.add_argument("query", help="module path inside the package, such as plans.profile.split_counts")
    parser.add_argument("tables_dir", help="folder holding the input tables")
    parser.add_argument("params", nargs="*", help="query parameters as name=value")
    parser.add_argument("--out", help="write the result as Parquet here (overwriting) instead of showing it")
    parser.add_argument("--cores", type=int, default=8, help="local cores when no cluster session exists")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.query.rpartition(".")
    func = getattr(importlib.import_module(f"wardrobe.{module_name}"), func_name)
    params = dict(p.split("=", 1) for p in args.params)
    spark = local_session(args.cores)
    df = func(spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(50, truncate=100)


if __name__ == "__main__":
    main()
