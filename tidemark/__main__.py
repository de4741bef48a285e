"""Run one job from the command line.

    python -m tidemark landed.landed_release_upsert /data/tables --show 20
    python -m tidemark state.current_document_state /data/tables --out /data/current --master yarn

The job is named as ``<plans module>.<function>``; it reads the tables folder and its result is
shown, or written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import importlib

from tidemark.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="plans module and function, such as landed.landed_release_upsert")
    parser.add_argument("tables_dir", help="folder holding the source tables")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and written tables")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tidemark.plans.{module_name}"), function_name)
    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, app_name=f"tidemark {args.job}", extra=extra)
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.printSchema()
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
