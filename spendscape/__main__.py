"""Entry point for ``python -m spendscape``."""

from spendscape.cli import main

raise SystemExit(main())
