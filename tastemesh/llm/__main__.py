"""Command-line entry point for the corpus jobs: ``python -m tastemesh.llm``."""

from tastemesh.cli import main
from tastemesh.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
