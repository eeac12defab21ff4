"""Command-line entry point for the corpus jobs: `python -m labelloom.llm JOB DATA_DIR`."""

from labelloom.cli import main
from labelloom.llm import queries

if __name__ == "__main__":
    main(modules=[queries.__name__])
