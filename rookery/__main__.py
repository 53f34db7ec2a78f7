"""Entry point for ``python -m rookery`` and for spark-submit."""

import sys

from rookery.cli import main

if __name__ == "__main__":
    sys.exit(main())
