"""Command-line interface. Each command function takes a context first; its other parameters become CLI options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from tickbars.cli import batch, streams
from tickbars.cli.options import OPTIONS, SHARED_OPTIONS, STREAM_OPTIONS, Context
from tickbars.streaming.progress import logging_progress


def _get_command_options(command: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(command).parameters.values())[1:]


def _to_flag_name(name: str) -> str:
    return name.replace("_", "-")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickbars", description="Clean trade streams and build candles on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for module, common_options in (
        (streams, SHARED_OPTIONS | STREAM_OPTIONS),
        (batch, SHARED_OPTIONS),
    ):
        for command in module.COMMANDS:
            summary = inspect.getdoc(command)
            subparser = subparsers.add_parser(
                _to_flag_name(command.__name__), help=summary, description=summary
            )
            subparser.set_defaults(command=command)
            for param in _get_command_options(command):
                param_kwargs = (
                    {"required": True}
                    if param.default is param.empty
                    else {"default": param.default}
                )
                subparser.add_argument(
                    f"--{_to_flag_name(param.name)}",
                    **OPTIONS[param.name],
                    **param_kwargs,
                )
            for name, option_kwargs in common_options.items():
                subparser.add_argument(f"--{_to_flag_name(name)}", **option_kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    command, context = args.command, Context(args)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tickbars").setLevel(logging.INFO)
    try:
        with (
            logging_progress(context.spark)
            if command in streams.COMMANDS
            else nullcontext()
        ):
            command(
                context,
                **{
                    param.name: getattr(args, param.name)
                    for param in _get_command_options(command)
                },
            )
    except KeyboardInterrupt:
        raise SystemExit("interrupted") from None
    except FileNotFoundError as error:
        raise SystemExit(str(error)) from None
