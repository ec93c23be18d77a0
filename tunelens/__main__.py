"""CLI entry point for ``python -m tunelens`` and ``spark-submit``."""

from tunelens.cli import main

if __name__ == "__main__":
    main()
