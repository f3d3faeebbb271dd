"""Entry point for `python -m waitmark` and `spark-submit`."""

from waitmark.cli import main

if __name__ == "__main__":
    main()
