"""CLI entry point for ``python -m placegauge`` and ``spark-submit``."""

from placegauge.cli import main

if __name__ == "__main__":
    main()
