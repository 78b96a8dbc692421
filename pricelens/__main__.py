"""CLI entry point for ``python -m pricelens`` and ``spark-submit``."""

import sys

from pricelens.cli import main

if __name__ == "__main__":
    sys.exit(main())
