"""CLI entry point for ``python -m viewlake`` and ``spark-submit``."""

import sys

from viewlake.cli import main

sys.exit(main())
