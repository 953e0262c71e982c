"""CLI entry point for ``python -m quotelake``."""

from quotelake.cli import main

raise SystemExit(main())
