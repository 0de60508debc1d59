"""CLI entry point for `python -m orderlake` and `spark-submit`."""

import sys

from orderlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
