"""Run one named batch job.

Usage: ``python -m playmart JOB DATA_DIR [--param NAME=VALUE ...] [--output PATH]``.

``--param`` sets a job parameter, such as ``k=10`` for a top-k report,
``pattern=%Love%`` for the title search or ``user_id=26`` for the user lookup;
values made of digits are passed as integers. With ``--output`` the result is
written there as Parquet (the folder must not exist yet); otherwise the first
``--show`` rows are printed. ``--list`` prints the job names. Under
``spark-submit``, the session comes from the submit options; otherwise a local
session with the recommended settings is started.
"""

from __future__ import annotations

import argparse
import sys

from playmart.jobs import JOBS
from playmart.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="playmart", description="Run a playmart batch job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter (repeatable)")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a known job name and a data folder (see --list)")
    params = {}
    for item in args.param:
        name, sep, value = item.partition("=")
        if not sep:
            parser.error(f"--param needs NAME=VALUE, got {item!r}")
        params[name] = int(value) if value.lstrip("-").isdigit() else value
    spark = build_session()
    result = JOBS[args.job](spark, args.data_dir, **params)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
