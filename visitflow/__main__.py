"""CLI entry point for ``python -m visitflow`` and spark-submit."""

import sys

from visitflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
