"""Entry point for `python -m exolake`."""

import sys

from exolake.cli import main

if __name__ == "__main__":
    sys.exit(main())
