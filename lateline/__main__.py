"""CLI entry point, run as ``python -m lateline`` or as the ``spark-submit`` application file."""

import sys

from lateline.cli import main

if __name__ == "__main__":
    sys.exit(main())
