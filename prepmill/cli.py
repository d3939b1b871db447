"""Command-line interface with one subcommand per function in `commands` and one option per parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from prepmill import commands
from prepmill.session import build_session


def _add_command(subparsers, command: Callable) -> None:
    docstring = inspect.getdoc(command)
    parser = subparsers.add_parser(
        command.__name__.replace("_", "-"),
        help=docstring.splitlines()[0],
        description=docstring,
    )
    parser.set_defaults(command=command)
    for parameter in list(inspect.signature(command).parameters.values())[1:]:
        flag = "--" + parameter.name.replace("_", "-")
        arg_type = (*get_args(parameter.annotation), parameter.annotation)[0]
        if arg_type is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=arg_type, required=True)
        else:
            parser.add_argument(
                flag,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)r",
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "prepmill", description="Prepare, score and evaluate machine-learning data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, value in vars(commands).items():
        if (
            inspect.isfunction(value)
            and value.__module__ == commands.__name__
            and not name.startswith("_")
        ):
            _add_command(subparsers, value)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the selected subcommand."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("prepmill").setLevel(logging.INFO)
    options.pop("command")(build_session(), **options)
