"""Entry point for ``python -m loadquay`` and ``spark-submit``."""

from loadquay.cli import main

raise SystemExit(main())
