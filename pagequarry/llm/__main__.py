"""Run as `python -m pagequarry.llm`, or pass this file to `spark-submit`."""

import sys

from pagequarry.cli import main
from pagequarry.llm.jobs import JOBS

sys.exit(main(jobs=JOBS))
