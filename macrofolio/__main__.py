"""CLI entry point for ``python -m macrofolio`` and ``spark-submit``."""

import logging
import sys

from macrofolio.cli import main

if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("macrofolio").setLevel(logging.INFO)
    sys.exit(main())
