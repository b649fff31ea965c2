"""Command-line runner: ``python -m ventamart <job> <source_dir> [--output PATH]``.

Runs one job over a source folder (or ``catalog:<database>``) and writes its
result as Parquet to ``--output`` (replacing it), or prints the first rows. Jobs
that keep a mart or a stored table take its folder from ``--location``; the same
folder again continues where the last run ended. A job that fails (for example
because candidates break a mart rule) ends with a non-zero exit code.
``python -m ventamart --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .session import build_session


def job_registry() -> dict:
    """Every job by name, each a function of spark, and of source_dir, location or both."""
    from .plans import (
        activity, analytics, approximate, balances, basket, customer_matching, history, mart, models, pharmacy,
        purchases, quality, reports, sales_totals, sequences, staging, unusual_days,
    )
    from .streaming import jobs as streaming
    from .streaming import reminders

    registry = {}
    for module in (reports, analytics, activity, balances, purchases, approximate, basket, models, quality,
                   pharmacy, staging, customer_matching, sequences, unusual_days, streaming, reminders):
        for name in getattr(module, "JOB_NAMES", ()):
            registry[name] = getattr(module, name)
    registry.update({
        "create_mart": mart.create_mart_job,
        "calendar_from_dates": mart.calendar_from_dates,
        "load_dim_customer": mart.load_dim_customer,
        "load_dim_delivery_efficiency": mart.load_dim_delivery_efficiency,
        "load_dim_organization": mart.load_dim_organization,
        "load_dim_product": mart.load_dim_product,
        "load_dim_satisfaction": mart.load_dim_satisfaction,
        "load_dim_time": mart.load_dim_time,
        "refresh_mart": mart.refresh_mart,
        "check_dimension_constraints": mart.check_dimension_constraints,
        "quarantine_rejected_dimension_rows": mart.quarantine_rejected_dimension_rows,
        "resume_dim_load": mart.resume_dim_load,
        "dimension_drift_report": mart.dimension_drift_report,
        "load_sales_fact": mart.load_sales_fact,
        "incremental_mart_load": mart.incremental_mart_load,
        "customer_dimension_history": history.customer_dimension_history,
        "incremental_sales_totals": sales_totals.incremental_sales_totals,
        "reset_mart": mart.reset_mart,
        "mart_sales_by_category_and_year": mart.sales_by_category_and_year,
        "mart_sales_by_product_line_and_quarter": mart.sales_by_product_line_and_quarter,
        "dimension_key_coverage": mart.dimension_key_coverage,
    })
    return registry


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ventamart", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source", nargs="?", help="source folder or catalog:<database>")
    parser.add_argument("--location", help="folder of the mart or stored tables to work on")
    parser.add_argument("--day", help="day the run stands for, as 2011-12-31, where a job has one")
    parser.add_argument("--output", help="write the result here as Parquet (replaced)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = job_registry()
    if args.list:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry:
        parser.error("give a job from --list")
    parameters = inspect.signature(registry[args.job]).parameters
    given = {"source_dir": args.source, "location": args.location, "day": args.day}
    given = {name: value for name, value in given.items() if name in parameters and value}
    missing = [name for name in ("source_dir", "location") if name in parameters
               and name not in given and parameters[name].default is inspect.Parameter.empty]
    if missing:
        parser.error(f"{args.job} needs " + " and ".join(
            {"source_dir": "a source", "location": "--location"}[name] for name in missing))
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(f"ventamart-{args.job}", args.master, conf)
    result = registry[args.job](spark, **given)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
