"""Run a job with ``python -m placefill``, or by passing this file to ``spark-submit``."""

import sys

from placefill.cli import main

if __name__ == "__main__":
    sys.exit(main())
