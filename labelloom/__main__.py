"""Entry point for `python -m labelloom` and for `spark-submit`."""

from labelloom.cli import main

if __name__ == "__main__":
    main()
