"""Entry point for ``python -m prairie``."""

import sys

from prairie.cli import main

sys.exit(main())
