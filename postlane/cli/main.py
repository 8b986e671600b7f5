"""Parse command-line arguments and run the selected job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from postlane.cli.jobs import REPORTS, Jobs
from postlane.functions.times import parse_day
from postlane.operators.clean import BRACE_RULES
from postlane.queries.catalogue import all_queries
from postlane.session import session_builder
from postlane.streaming.archiver import CLOCKS

# Shared option definitions. Each option has the same meaning in every job that accepts it.
_OPTIONS = {
    "archive": {"help": "root of the archive"},
    "below_mb": {
        "help": "merge only parts smaller than this, and leave the others where they are",
        "type": int,
    },
    "braces": {
        "help": "strip the curly braces, or drop them with all they enclose",
        "choices": list(BRACE_RULES),
    },
    "catalog_name": {"help": "name of the table in the catalog, such as shop.posts"},
    "checkpoint": {"help": "folder in which the job records its progress"},
    "clock": {"help": "whose time decides a message's day", "choices": list(CLOCKS)},
    "cutoff": {
        "help": "YYYY-MM-DD; this day and later ones stay whole",
        "type": parse_day,
    },
    "dataset": {"help": "folder with a Parquet snapshot of each stage"},
    "day": {"help": "YYYY-MM-DD", "type": parse_day},
    "days": {
        "help": "YYYY-MM-DD; all days, where it may be left out",
        "type": parse_day,
        "nargs": "+",
    },
    "first_day": {"help": "YYYY-MM-DD", "type": parse_day},
    "folder": {"help": "folder that receives the output"},
    "horizon_minutes": {
        "help": "suppress only repeats this close together, and forget older ids",
        "type": int,
    },
    "interval": {
        "help": 'run until stopped, with an increment every e.g. "1 minute"; otherwise until caught up'
    },
    "key": {
        "help": "columns of the table's key; none for an append-only table",
        "nargs": "+",
    },
    "last_day": {"help": "YYYY-MM-DD", "type": parse_day},
    "messages": {"help": "location of a stream's quarantine"},
    "model": {"help": "folder of the model, which is trained if there is none"},
    "name": {
        "help": "name of the query",
        "choices": sorted(all_queries()),
        "metavar": "NAME",
    },
    "offset": {"help": "number of rows to skip", "type": int},
    "output": {
        "help": "table to replace with the result; without it the first rows are shown"
    },
    "parquet": {"help": "a Parquet file or folder"},
    "picks": {"help": "number of rows to draw", "type": int},
    "prefix": {"help": "start of the tables' names"},
    "quarantine": {"help": "table that keeps what the job refuses"},
    "report": {
        "help": "name of the report",
        "choices": list(REPORTS),
        "metavar": "NAME",
    },
    "requests": {"help": "folder in which Parquet files of requests arrive"},
    "run_name": {
        "help": "name of this run; repeat it to finish a stopped run without doubling rows"
    },
    "seed": {"help": "the same seed draws the same rows", "type": int},
    "served": {"help": "location of the keyed table"},
    "source": {"help": "location of the source table"},
    "statement": {"help": "an SQL query"},
    "streamed": {"help": "location of the append-only table"},
    "table": {"help": "location of the table to write"},
    "tables": {
        "help": "tables that the query can use",
        "nargs": "+",
        "metavar": "NAME=LOCATION",
    },
    "topic": {"help": "kafka://<servers>/<topic>, or a folder"},
}

# Jobs that dispatch to a registry of functions. Their help text includes a summary of each function.
_SUBCOMMAND_REGISTRIES = {"report": REPORTS, "query": all_queries()}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="postlane", description="Collect, clean and serve posts with Spark."
    )
    parser.add_argument(
        "--increment-size",
        type=int,
        help="most messages (Kafka) or files (folders) per increment",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in vars(Jobs).items():
        if not name.startswith("_"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"),
                help=job.__doc__,
                description=job.__doc__,
                epilog=_format_summaries(_SUBCOMMAND_REGISTRIES.get(name, {})),
                formatter_class=argparse.RawDescriptionHelpFormatter,
            )
            _add_options(subparser, job)
    return parser


def _format_summaries(functions: Mapping[str, Callable]) -> str:
    return "\n".join(
        f"{name}\n    {function.__doc__.splitlines()[0]}"
        for name, function in functions.items()
    )


def _add_options(subparser: argparse.ArgumentParser, job: Callable[..., None]) -> None:
    subparser.set_defaults(job=job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        kwargs = (
            {"required": True}
            if parameter.default is parameter.empty
            else {"default": parameter.default}
        )
        subparser.add_argument(
            "--" + name.replace("_", "-"), **kwargs, **_OPTIONS[name]
        )


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("postlane").setLevel(logging.INFO)
    job = options.pop("job")
    spark = session_builder(job.__name__).getOrCreate()
    job(Jobs(spark, options.pop("increment_size")), **options)
