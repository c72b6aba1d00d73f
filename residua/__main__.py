"""CLI entry point for ``python -m residua`` and ``spark-submit``."""

from residua.cli import main

if __name__ == "__main__":
    main()
