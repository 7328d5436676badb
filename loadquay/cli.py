"""Command-line interface: ``python -m loadquay <job> --<parameter> <value> ...``.

Each job's options are generated from its function signature, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from loadquay.errors import LoadError
from loadquay.jobs import (
    contacts,
    enrich,
    export,
    ingest,
    load,
    maintain,
    replay,
    resume,
)
from loadquay.plans.catalog import get_all_plans
from loadquay.session import build_session
from loadquay.sinks.tables import replace_table
from loadquay.streaming import landing, people
from loadquay.streaming.runner import StreamOptions

logger = logging.getLogger(__name__)


def run_plan(
    spark: SparkSession, name: str, data_dir: str, output_table: str | None = None
) -> None:
    """Run a predefined plan on a data directory and write the result to a table or preview it."""
    plans = get_all_plans()
    if name not in plans:
        raise LoadError(f"there is no plan {name!r}; run-plan --help lists them")
    result_df = plans[name](spark, data_dir)
    if output_table:
        replace_table(result_df, output_table)
    else:
        result_df.show(truncate=60)


_JOB_FUNCTIONS = (
    load.load_plain,
    load.load_csv,
    load.load_whole_files,
    load.load_birth_counts,
    load.append_conformed,
    ingest.ingest_files,
    ingest.ingest_runs,
    ingest.ingest_folder,
    ingest.ingest_table,
    resume.ingest_pending,
    replay.replay_rejects,
    enrich.enrich_first_match,
    enrich.enrich_in_place,
    enrich.load_and_enrich,
    enrich.append_email_job_groups,
    contacts.merge_contacts,
    contacts.build_master,
    contacts.store_phone_address_groups,
    maintain.archive_files,
    maintain.snapshot_people,
    maintain.merge_job_files,
    maintain.upsert_files,
    maintain.backfill_files,
    maintain.compact_table,
    export.dump_records,
    export.dump_query,
    export.dump_groups,
    export.export_csv,
    export.audit_table,
    landing.stream_ingest,
    landing.stream_reject_rates,
    people.stream_enrich,
    people.stream_latest_jobs,
    people.stream_contacts,
    people.stream_new_entries,
    run_plan,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected job and return the exit code."""
    args = vars(_build_parser().parse_args(argv))
    job = args.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("loadquay").setLevel(logging.INFO)
    spark = build_session(f"loadquay {job.__name__}")
    try:
        if "checkpoint" in args:
            option_names = inspect.signature(StreamOptions).parameters
            options = StreamOptions(**{name: args.pop(name) for name in option_names})
            job(spark, **args, options=options).awaitTermination()
        else:
            job(spark, **args)
    except LoadError as error:
        logger.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loadquay", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _JOB_FUNCTIONS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            epilog=_format_plan_overview() if job is run_plan else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _format_plan_overview() -> str:
    summaries = (
        f"  {name}\n      {inspect.getdoc(plan).splitlines()[0]}"
        for name, plan in sorted(get_all_plans().items())
    )
    return "\n".join(["plans:", *summaries])


def _add_options(parser: argparse.ArgumentParser, func: Callable[..., Any]) -> None:
    converters = {
        "str": str,
        "int": int,
        "datetime": datetime.fromisoformat,
        "Sequence[str]": lambda text: text.split(","),
        "str | Schema": _schema_text,
    }
    for name, param in inspect.signature(func).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        type_name = param.annotation.removesuffix(" | None")
        if type_name == "StreamOptions":
            _add_options(parser, StreamOptions)
        elif type_name == "bool":
            parser.add_argument(flag, action="store_true")
        elif type_name != "SparkSession":
            required = param.default is param.empty
            default = None if required else param.default
            parser.add_argument(
                flag, type=converters[type_name], required=required, default=default
            )


def _schema_text(argument: str) -> str:
    """Return schema text, given either inline or as the path to a local ``.json`` file."""
    return (
        Path(argument).read_text(encoding="utf-8")
        if argument.endswith(".json")
        else argument
    )
