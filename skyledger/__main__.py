"""Entry point for ``python -m skyledger`` and for ``spark-submit``."""

import sys

from skyledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
