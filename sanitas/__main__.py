"""Run one job over a data folder and save its result.

    python -m sanitas <job> <data folder> <output folder> [--format parquet|json]

``<job>`` is the name of a ``*_job`` function in ``sanitas.plans`` without
the suffix (for example ``dashboard``, ``sector_report``,
``ingest_visit_documents``). The session reads ``spark.checkpoint.dir`` for
jobs that write table versions.
"""

from __future__ import annotations

import argparse

from sanitas.plans import documents, registry, reports, streams, views
from sanitas.session import build_session

MODULES = [reports, views, documents, registry, streams]


def jobs() -> dict:
    """Every ready-to-run job by name."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_job"):
                found[attr[:-len("_job")]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m sanitas", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data")
    parser.add_argument("output")
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    args = parser.parse_args(argv)
    spark = build_session()
    result = available[args.job](spark, args.data)
    writer = result.write.mode("overwrite")
    if args.format == "json":
        writer.option("ignoreNullFields", "false").json(args.output)
    else:
        writer.parquet(args.output)


if __name__ == "__main__":
    main()
