"""CLI entry point for ``python -m gatebook`` and ``spark-submit``."""

import sys

from gatebook.cli import main

if __name__ == "__main__":
    sys.exit(main())
