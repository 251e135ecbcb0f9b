"""CLI entry point, run with `python -m tollcast` or as the application file for `spark-submit`."""

from tollcast.cli import main

if __name__ == "__main__":
    main()
