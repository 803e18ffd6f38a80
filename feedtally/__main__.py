"""Run a report from the command line; see ``feedtally.cli``."""

import sys

from feedtally.cli import main

sys.exit(main())
