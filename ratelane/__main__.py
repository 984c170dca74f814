"""Entry point for ``python -m ratelane``."""

from ratelane.cli import main

raise SystemExit(main())
