"""CLI entry point for `python -m lullcast` and spark-submit."""

import sys

from lullcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
