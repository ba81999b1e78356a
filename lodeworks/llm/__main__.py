"""Entry point for ``python -m lodeworks.llm`` and ``spark-submit``."""

import sys

from lodeworks.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
