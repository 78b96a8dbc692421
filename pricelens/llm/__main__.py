"""CLI entry point for the corpus jobs: ``python -m pricelens.llm <job> --data-dir <folder>``."""

import sys

from pricelens.cli import main
from pricelens.llm import queries

if __name__ == "__main__":
    sys.exit(main(offered={name: getattr(queries, name) for name in queries.__all__}))
