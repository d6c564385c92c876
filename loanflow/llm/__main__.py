"""Entry point for ``python -m loanflow.llm`` and ``spark-submit``."""

import sys

from loanflow.cli import main
from loanflow.llm.commands import COMMANDS

if __name__ == "__main__":
    sys.exit(main(program="loanflow.llm", offered=COMMANDS))
