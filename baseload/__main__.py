"""CLI entry point. Run with `python -m baseload` or pass this file to spark-submit."""

import sys

from baseload.cli import main

if __name__ == "__main__":
    sys.exit(main())
