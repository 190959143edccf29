"""CLI entry point for ``python -m tastemesh`` and ``spark-submit``."""

from tastemesh.cli import main

if __name__ == "__main__":
    main()
