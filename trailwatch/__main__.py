"""CLI entry point for ``python -m trailwatch`` and ``spark-submit``."""

from trailwatch.cli import main

if __name__ == "__main__":
    main()
