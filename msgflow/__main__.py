"""``python -m msgflow``: see :mod:`msgflow.cli`."""

import sys

from msgflow.cli import main

sys.exit(main())
