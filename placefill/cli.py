"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import SparkSession

from placefill.errors import InputError, OutputError
from placefill.jobs import (
    crawl,
    directory,
    end_to_end,
    enrich,
    inbox,
    incremental,
    learning,
    members,
    pages,
    summaries,
)
from placefill.jobs.result import JobResult, finish_job
from placefill.queries.catalog import all_queries
from placefill.session import build_session
from placefill.sources import outputs
from placefill.sources.scratch import temporary_tables
from placefill.streaming import fetches as fetch_streams
from placefill.streaming import locations as location_streams
from placefill.streaming import members as member_streams
from placefill.streaming.runner import Pace

EXIT_PARTIAL_FAILURE = 1
EXIT_REJECTED = 2

OPTION_HELP = {
    "locations": "semicolon CSV with a postcode column, or a .parquet table",
    "directory": "folder of *_manege.csv province files, or a .parquet table of their entries",
    "entries": "Parquet table of directory entries with their export times",
    "lookups": "lookup file as comma CSV, or a .parquet table",
    "pages": "Parquet fetch log of the business directory, or the output of compact-pages",
    "member_pages": "Parquet fetch log of the member directory, or the output of compact-pages",
    "searches": "Parquet table of stored search results",
    "roots": "Parquet table with a root_url column",
    "runs": "Parquet table of requested crawls with their options",
    "spellings": "'nl' for the Dutch provinces, or a Parquet table of spellings",
    "provinces": "comma list of provinces; all by default",
    "inbox": "folder of delivered files, or a .parquet table with one file per row",
    "verdicts": "Parquet table of entry and lookup pairs with a person's verdict",
    "trained": "output folder of an earlier training",
    "arriving": "folder into which Parquet files arrive",
    "store": "folder for the job's tables and progress; give the same one to go on",
    "work": "folder for the stages; give the same one to go on",
    "output": "folder to write to; earlier output in it is replaced",
    "site": "origin that the pages' relative links belong to, such as https://www.gids.example",
}


def query(spark: SparkSession, name: str, data_dir: str, output: str) -> JobResult:
    """Run a named query over a folder of the standard tables and write its result as Parquet."""
    queries = all_queries()
    if name not in queries:
        raise InputError(
            f"There is no query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    table, report = outputs.write_table(queries[name](spark, data_dir), output)
    return finish_job(name, table, **report)


JOBS: tuple[Callable[..., JobResult], ...] = (
    end_to_end.enrich_end_to_end,
    crawl.crawl_one,
    crawl.crawl_roots,
    crawl.crawl_runs,
    crawl.crawl_provinces,
    crawl.crawl_key_lists,
    crawl.plan_next_fetches,
    pages.compact_pages,
    pages.extract_records,
    members.look_up_members,
    members.plan_next_searches,
    members.check_lookups,
    enrich.enrich_from_directory,
    enrich.fill_from_lookups,
    enrich.enrich_from_both,
    enrich.audit_enrichment,
    inbox.check_inbox,
    inbox.load_directory_files,
    inbox.load_location_files,
    inbox.enrich_inbox,
    inbox.read_key_lists,
    directory.build_directory,
    directory.build_history,
    directory.build_register,
    incremental.upsert_directory,
    incremental.refresh_enriched,
    summaries.list_postcodes,
    summaries.list_unmatched,
    summaries.sketch_postcodes,
    summaries.build_prefilter,
    summaries.screen_directory,
    learning.train_business_match,
    learning.score_business_pairs,
    learning.train_lookup_priority,
    learning.rank_postcodes,
    learning.train_address_extraction,
    learning.extract_addresses,
    location_streams.enrich_arriving_locations,
    location_streams.queue_new_postcodes,
    fetch_streams.track_company_records,
    fetch_streams.track_fetch_health,
    member_streams.track_lookup_state,
    member_streams.pair_searches_with_members,
    query,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and print its metrics as JSON. Return 0, ``EXIT_PARTIAL_FAILURE`` or ``EXIT_REJECTED``."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    if "files_per_batch" in options:
        options["pace"] = Pace(*(options.pop(field.name) for field in fields(Pace)))
    spark = build_session(f"placefill {job.__name__}", dict(options.pop("conf")))
    try:
        with temporary_tables(spark):
            result = job(spark, **options)
    except (InputError, OutputError) as error:
        logging.getLogger("placefill").error("%s: %s", job.__name__, error)
        return EXIT_REJECTED
    print(json.dumps(result.report))
    return EXIT_PARTIAL_FAILURE if result.error else 0


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, deriving subcommands, options and help text from job signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="placefill", description="Match and enrich locations by postcode on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=description.split("\n")[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--conf", type=_setting, action="append", default=[], metavar="KEY=VALUE"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{_to_kebab_case(parameter.name)}"
    param_type = parameter.annotation
    if param_type is Pace:
        parser.add_argument(
            "--files-per-batch",
            type=int,
            default=0,
            help="0 takes all waiting files at once",
        )
        parser.add_argument(
            "--every-seconds",
            type=int,
            default=0,
            help="0 stops once the stream has caught up",
        )
        parser.add_argument(
            "--state-partitions",
            type=int,
            default=0,
            help="0 takes the session's shuffle partitions",
        )
    elif param_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        converter = datetime.fromisoformat if param_type is datetime else param_type
        required = parameter.default is parameter.empty
        help_text = OPTION_HELP.get(parameter.name)
        parser.add_argument(
            flag,
            type=converter,
            required=required,
            default=parameter.default,
            help=help_text,
        )


def _setting(argument: str) -> tuple[str, str]:
    key, separator, value = argument.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {argument!r}")
    return key, value


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
