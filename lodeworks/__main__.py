"""Entry point for ``python -m lodeworks`` and ``spark-submit``."""

import sys

from lodeworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
