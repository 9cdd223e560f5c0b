"""Entry point for ``python -m tallyfolio`` and ``spark-submit``."""

from tallyfolio.cli import main

raise SystemExit(main())
