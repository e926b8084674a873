"""CLI entry point for ``python -m varve`` and ``spark-submit varve/__main__.py``."""

import sys

from varve.cli import main

if __name__ == "__main__":
    sys.exit(main())
