"""Entry point for ``python -m tickflow``; this file can also be passed to ``spark-submit``."""

import sys

from tickflow.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
