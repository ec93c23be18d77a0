"""The command line: ``python -m tunelens COMMAND``.

Every option can also be set in the environment: ``--trigger-seconds`` as
``TUNELENS_TRIGGER_SECONDS``, and so on.
"""

import argparse
import logging
from collections.abc import Sequence

from tunelens import catalog
from tunelens.cli import commands
from tunelens.cli.options import add_option
from tunelens.session import build_session

_PRODUCER_OPTIONS = (
    "player-polls",
    "history-polls",
    "poll-format",
    "mood-answers",
    "poller-state",
    "state",
    "log",
)
_TRIGGER_OPTIONS = ("trigger-seconds", "once")


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands, with defaults taken from the environment as it is now."""
    parser = argparse.ArgumentParser(prog="tunelens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: commands.Command, *options: str) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        sub.set_defaults(command=command)
        for name in options:
            add_option(sub, name)
        return sub

    add(commands.produce, *_PRODUCER_OPTIONS)
    add(
        commands.produce_live, *_PRODUCER_OPTIONS, *_TRIGGER_OPTIONS, "patience-seconds"
    )
    add(commands.reconcile, "state", "save-to")
    add(
        commands.consume, "log", "plays", "checkpoint", *_TRIGGER_OPTIONS, "batch-limit"
    )
    add(commands.replay, "log", "plays", "checkpoint")
    add(commands.compact, "plays")
    add(commands.dashboard, "plays", "output")
    add(commands.show, "output")
    live = add(commands.live, "log", "output", *_TRIGGER_OPTIONS, "batch-limit")
    live.add_argument("job", choices=commands.STREAMING_JOBS)
    add(
        commands.watch,
        "player-polls",
        "poll-format",
        "output",
        *_TRIGGER_OPTIONS,
        "patience-seconds",
    )
    add(commands.score, "plays", "song-features", "output")
    add(commands.archive, "plays", "output")
    add(commands.end_to_end, "data", "output")
    query = add(commands.query, "data", "save-to")
    query.add_argument(
        "name", choices=catalog.QUERIES, metavar="NAME", help="see below"
    )
    query.epilog = "\n".join(
        f"{name}: {catalog.describe_query(name)}" for name in catalog.QUERIES
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tunelens").setLevel(logging.INFO)
    options.command(build_session(), options)
