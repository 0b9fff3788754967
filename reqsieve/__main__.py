"""Entry point for ``python -m reqsieve`` and for ``spark-submit``."""

import sys

from reqsieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
