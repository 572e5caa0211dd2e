"""Entry point for `python -m chandlery` and spark-submit."""

import sys

from chandlery.cli import main

if __name__ == "__main__":
    sys.exit(main())
