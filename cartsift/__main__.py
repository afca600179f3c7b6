"""Entry point for ``python -m cartsift`` and ``spark-submit``."""

import sys

from cartsift.cli import main

if __name__ == "__main__":
    sys.exit(main())
