"""Command-line interface with one subcommand per analysis, batch job and streaming job."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from ratelane import jobs, plans, streaming
from ratelane.errors import RatelaneError
from ratelane.session import build_session
from ratelane.sources.outputs import Outputs

# Command-specific options, in addition to the input and output directories.
OPTIONS = {
    "model_dir": {
        "help": "the output folder of fit_final_model; without it a model is fitted first"
    },
    "rate_file": {
        "required": True,
        "help": "the CSV file with a rate for every line of the form",
    },
    "curve_file": {
        "required": True,
        "help": "the CSV file with a rate for each December day of the scenario",
    },
    "batch_id": {
        "required": True,
        "type": int,
        "help": "the form that the rate file must cover",
    },
    "scenario_id": {
        "required": True,
        "type": int,
        "help": "the scenario that the curve must show",
    },
    "deliveries": {"help": "a CSV file of priced loads, or a folder of them"},
    "forms": {"help": "a blank form as a CSV file, or a folder of them"},
    "what_if": {"help": "a CSV file of what-if rows, or a folder of them"},
    "tables": {
        "nargs": "+",
        "required": True,
        "help": "the names of the tables to profile",
    },
}


def discover_commands() -> dict[str, Callable]:
    """Return the public functions whose first two parameters are ``spark`` and ``input_dir``, keyed by name."""
    commands = {}
    for package in (jobs, streaming, plans):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                parameters = list(inspect.signature(function).parameters)
                if not name.startswith("_") and parameters[:2] == [
                    "spark",
                    "input_dir",
                ]:
                    commands[name] = function
    return commands


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ratelane", description="Profile, repair, model and price truck loads."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in discover_commands().items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(function=function)
        subparser.add_argument(
            "--input",
            dest="input_dir",
            required=True,
            help="the folder of input tables",
        )
        subparser.add_argument(
            "--output",
            dest="output_dir",
            required=True,
            help="the folder to publish under",
        )
        for option in OPTIONS.keys() & inspect.signature(function).parameters.keys():
            subparser.add_argument(f"--{option.replace('_', '-')}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the first rows of its result and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    function = options.pop("function")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ratelane").setLevel(logging.INFO)
    spark = build_session()
    try:
        if "output_dir" in inspect.signature(function).parameters:
            result = function(spark, **options)
        else:
            publisher = Outputs(spark, options.pop("output_dir"))
            result = publisher.table(function.__name__, function(spark, **options))
    except RatelaneError as exc:
        print(f"{function.__name__} failed: {exc}", file=sys.stderr)
        return 1
    result.show()
    return 0
