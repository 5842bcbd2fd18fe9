"""Entry point for ``python -m roadrisk``."""

import sys

from roadrisk.cli import main

if __name__ == "__main__":
    sys.exit(main())
