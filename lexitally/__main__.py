"""Entry point for ``python -m lexitally`` and for ``spark-submit``."""

import sys

from lexitally.cli import main

if __name__ == "__main__":
    sys.exit(main())
