"""CLI entry point for the corpus jobs: `python -m signalflow.llm --help`."""

from signalflow.cli import main
from signalflow.llm.jobs import COMMANDS

main(commands=COMMANDS, program="signalflow.llm")
