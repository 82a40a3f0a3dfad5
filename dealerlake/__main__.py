"""CLI entry point for ``python -m dealerlake`` and ``spark-submit``."""

import sys

from dealerlake.cli import main

sys.exit(main())
