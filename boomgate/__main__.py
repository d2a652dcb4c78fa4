"""CLI entry point for ``python -m boomgate`` and ``spark-submit``."""

import sys

from boomgate.cli import main

if __name__ == "__main__":
    sys.exit(main())
