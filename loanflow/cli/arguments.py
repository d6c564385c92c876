"""Command registration helpers and shared CLI options."""

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from loanflow.errors import ConfigurationError
from loanflow.sources.topics import FolderTopic, KafkaTopic, ScramLogin, Topic

# Read the password from the environment: CLI arguments appear in process lists and scheduler logs.
PASSWORD_ENV_VAR = "LOANFLOW_KAFKA_PASSWORD"

Handler = Callable[[SparkSession, Namespace], None]
Option = Callable[[ArgumentParser], object]


class Command(NamedTuple):
    """A CLI subcommand. The handler's docstring is used as its help text."""

    name: str
    handler: Handler
    options: Sequence[Option]


class CommandGroup(list[Command]):
    """A group of related commands."""

    def add(self, name: str, *options: Option) -> Callable[[Handler], Handler]:
        """Return a decorator that registers a function as the command's handler."""

        def register(handler: Handler) -> Handler:
            self.append(Command(name, handler, options))
            return handler

        return register


def option(name: str, help_text: str, **kwargs) -> Option:
    """Define a non-path option; ``kwargs`` are forwarded to ``add_argument``."""
    return lambda parser: parser.add_argument(name, help=help_text, **kwargs)


def input_path(name: str, help_text: str, required: bool = True) -> Option:
    """Define a read-only input path option."""
    return _path_option("reads", name, help_text, required)


def output_path(name: str, help_text: str, required: bool = True) -> Option:
    """Define an output path option, which must not overlap the command's other paths."""
    return _path_option("writes", name, help_text, required)


def _path_option(role: str, name: str, help_text: str, required: bool) -> Option:
    def add_option(parser: ArgumentParser) -> None:
        argument = parser.add_argument(
            name, help=help_text, metavar="PATH", required=required
        )
        parser.get_default(role).append(argument.dest)

    return add_option


def topic_options(parser: ArgumentParser) -> None:
    """Add the topic selection and connection options to the parser."""
    topic_group = parser.add_mutually_exclusive_group(required=True)
    topic_group.add_argument("--topic", help="Kafka topic")
    topic_group.add_argument(
        "--topic-folder", metavar="PATH", help="Parquet standing in for a topic"
    )
    parser.get_default("reads").append("topic_folder")
    parser.add_argument("--servers", help="Kafka bootstrap servers")
    parser.add_argument(
        "--username", help=f"SCRAM user; the password is ${PASSWORD_ENV_VAR}"
    )
    parser.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="further setting of the Kafka connector; may be repeated",
    )


def topic_from_args(args: Namespace, files_per_batch: int | None = None) -> Topic:
    """Build a topic from the arguments defined by ``topic_options``."""
    if args.topic_folder:
        return FolderTopic(args.topic_folder, files_per_batch)
    if not args.servers:
        raise ConfigurationError("--topic needs --servers")
    if args.username and PASSWORD_ENV_VAR not in os.environ:
        raise ConfigurationError(f"--username needs the password in {PASSWORD_ENV_VAR}")
    login = (
        ScramLogin(args.username, os.environ[PASSWORD_ENV_VAR])
        if args.username
        else None
    )
    return KafkaTopic(args.servers, args.topic, login, dict(args.kafka_option))
