"""CLI entry point for `python -m hirewood` and `spark-submit`."""

from hirewood.cli import main

if __name__ == "__main__":
    main()
