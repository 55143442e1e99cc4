"""Entry point for `python -m staffcast` and spark-submit."""

import sys

from staffcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
