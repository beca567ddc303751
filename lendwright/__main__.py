"""CLI entry point for `python -m lendwright` and `spark-submit`."""

from lendwright.cli import main

if __name__ == "__main__":
    main()
