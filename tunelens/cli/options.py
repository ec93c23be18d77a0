"""CLI options shared across commands."""

import argparse

from tunelens.plans.messages.intake import TRIGGER_INTERVAL
from tunelens.settings import from_environment, variable_name
from tunelens.streaming.lateness import DEFAULT_WATERMARK_DELAY

# Maps each option to its argparse keyword arguments. Options without a default are required.
OPTIONS = {
    "data": {"help": "the folder with the input tables, as NAME.parquet"},
    "player-polls": {"help": "where the player snapshots land"},
    "history-polls": {"help": "where the history snapshots land"},
    "poll-format": {
        "help": "the file format of the snapshots",
        "default": "parquet",
        "choices": ["parquet", "json"],
    },
    "mood-answers": {"help": "the scoring model's earlier answers", "default": None},
    "song-features": {
        "help": "the features to start from on the very first run",
        "default": None,
    },
    "poller-state": {
        "help": "the track ids to start from on the very first run",
        "default": None,
    },
    "state": {"help": "the folder in which the producer keeps its state"},
    "log": {"help": "the play log: a folder or kafka://host:port/topic"},
    "plays": {
        "help": "the plays: a folder, a JDBC URL, or 'jdbc:' for the configured database"
    },
    "checkpoint": {"help": "a durable folder for the consumer's progress"},
    "output": {"help": "the folder that holds the job's results and state"},
    "save-to": {
        "help": "write the whole result to this new Parquet folder",
        "default": None,
    },
    "trigger-seconds": {
        "help": "the time between batches",
        "default": TRIGGER_INTERVAL.total_seconds(),
        "type": float,
    },
    "patience-seconds": {
        "help": "how long to wait for delayed polls",
        "default": DEFAULT_WATERMARK_DELAY.total_seconds(),
        "type": float,
    },
    "batch-limit": {
        "help": "the most files, or Kafka messages, in one batch",
        "default": None,
        "type": int,
    },
}

# Boolean flags. Setting a flag's environment variable to any of TRUTHY_VALUES enables it.
FLAGS = {"once": "take what has arrived, then end"}
TRUTHY_VALUES = ("1", "true", "yes")


def add_option(parser: argparse.ArgumentParser, name: str) -> None:
    """Add ``--name`` to the parser. Its environment variable, if set, overrides the default."""
    env_value = from_environment(name)
    env_hint = f"[{variable_name(name)}]"
    if name in FLAGS:
        is_enabled = env_value is not None and env_value.lower() in TRUTHY_VALUES
        spec = {"help": FLAGS[name], "action": "store_true", "default": is_enabled}
    else:
        spec = OPTIONS[name] | ({} if env_value is None else {"default": env_value})
    kwargs = spec | {"help": f"{spec['help']} {env_hint}"}
    parser.add_argument(f"--{name}", required="default" not in spec, **kwargs)
