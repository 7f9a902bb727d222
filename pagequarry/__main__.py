"""Run as `python -m pagequarry`, or pass this file to `spark-submit`."""

import sys

from pagequarry.cli import main

sys.exit(main())
