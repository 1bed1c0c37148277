"""CLI entry point. Run with ``python -m tickstrata`` or pass this file to ``spark-submit``."""

import sys

from tickstrata.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
