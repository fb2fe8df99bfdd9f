"""Command-line entry points for schedulers.

    python -m shoplake.cli nightly --source <landing dir> --lake <lake dir>
    python -m shoplake.cli full-load --source <landing dir> --lake <lake dir>

(or ``spark-submit shoplake/cli.py ...`` with the package on the Python path)

``nightly`` is safe to rerun after a stop: it resumes after its last
finished stage. The lake folder must be shared by all
executors (for example below ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse

from shoplake.plans import loads
from shoplake.session import build_session, ensure_checkpoint_dir
from shoplake.sources.lake import Lake
from shoplake.sources.landing import Landing


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoplake")
    parser.add_argument("job", choices=["nightly", "full-load"])
    parser.add_argument("--source", required=True, help="folder of the landing tables")
    parser.add_argument("--lake", required=True, help="root folder of the lake")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"shoplake-{args.job}")
    ensure_checkpoint_dir(spark)
    landing = Landing(spark, args.source)
    lake = Lake(spark, args.lake)
    if args.job == "nightly":
        result = loads.nightly_incremental_run(lake, landing)
    else:
        result = loads.full_load(lake, landing)
    result.show(100, truncate=False)


if __name__ == "__main__":
    main()
