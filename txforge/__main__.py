"""CLI entry point for `python -m txforge` and `spark-submit`."""

from txforge.cli import main

main()
