"""CLI entry point for ``python -m inkstream`` and ``spark-submit``."""

from inkstream.cli import main

if __name__ == "__main__":
    main()
