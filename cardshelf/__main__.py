"""Entry point for ``python -m cardshelf`` and for ``spark-submit``."""

import sys

from cardshelf.cli import main

if __name__ == "__main__":
    sys.exit(main())
