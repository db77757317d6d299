"""CLI entry point for `python -m pumpcast` and `spark-submit`."""

import sys

from pumpcast.cli import main

sys.exit(main())
