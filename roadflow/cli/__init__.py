"""Command-line interface with one subcommand per job, each a thin wrapper around the library."""

from roadflow.cli.app import build_parser, main

__all__ = ["build_parser", "main"]
