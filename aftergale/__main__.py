"""Entry point for ``python -m aftergale``."""

import sys

from aftergale.cli import main

if __name__ == "__main__":
    sys.exit(main())
