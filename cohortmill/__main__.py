"""Entry point for ``python -m cohortmill``."""

import sys

from cohortmill.cli import main

sys.exit(main())
