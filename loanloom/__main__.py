"""CLI entry point for ``python -m loanloom``."""

from loanloom.cli import main

main()
