"""CLI entry point for ``python -m haulwatch`` and ``spark-submit``."""

import sys

from haulwatch.cli import main

sys.exit(main())
