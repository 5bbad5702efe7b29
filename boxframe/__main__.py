"""CLI entry point for `python -m boxframe` and `spark-submit`."""

import sys

from boxframe.cli import main

sys.exit(main())
