"""CLI entry point. Run with ``python -m lotlake``, or pass this file to ``spark-submit``."""

import sys

from lotlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
