"""CLI entry point. Run ``python -m rowferry <job> ...`` or pass this file to ``spark-submit``."""

import sys

from rowferry.cli import main

sys.exit(main())
