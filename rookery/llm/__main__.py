"""Entry point for ``python -m rookery.llm`` and for spark-submit."""

import sys

from rookery.catalog import get_module_jobs
from rookery.cli import main
from rookery.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=get_module_jobs(jobs)))
