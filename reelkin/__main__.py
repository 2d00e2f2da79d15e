"""Entry point for ``python -m reelkin`` and for ``spark-submit``."""

import sys

from reelkin.cli import main

if __name__ == "__main__":
    sys.exit(main())
