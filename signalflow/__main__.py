"""CLI entry point for `python -m signalflow` and spark-submit."""

from signalflow.cli import main

main()
