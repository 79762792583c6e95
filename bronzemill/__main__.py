"""Entry point for ``python -m bronzemill`` and spark-submit."""

import sys

from bronzemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
