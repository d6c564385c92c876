"""Entry point for ``python -m loanflow`` and ``spark-submit``."""

import sys

from loanflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
