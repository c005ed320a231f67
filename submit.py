"""Entry point for ``spark-submit``. Accepts the same arguments as ``python -m spendscape``."""

from spendscape.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
