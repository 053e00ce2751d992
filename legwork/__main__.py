"""Run a job: ``python -m legwork JOB ...`` or ``spark-submit legwork/__main__.py JOB ...``."""

import sys

from legwork.cli import main

sys.exit(main())
