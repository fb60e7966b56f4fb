"""CLI entry point: run ``python -m quaybook``, or pass this file to ``spark-submit``."""

from quaybook.cli import main

main()
