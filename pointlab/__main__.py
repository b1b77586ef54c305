"""CLI entry point for `python -m pointlab` and `spark-submit`."""

from pointlab.cli import main

if __name__ == "__main__":
    main()
