"""CLI entry point for `python -m shelfspan` and `spark-submit shelfspan/__main__.py`."""

from shelfspan.cli import main

main()
