"""Entry point for ``python -m ledgerscore`` and for ``spark-submit``."""

import sys

from ledgerscore.cli import main

sys.exit(main())
