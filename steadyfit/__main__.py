"""CLI entry point for `python -m steadyfit`."""

import sys

from steadyfit.cli import main

if __name__ == "__main__":
    sys.exit(main())
