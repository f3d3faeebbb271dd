"""Command-line entry point for the corpus jobs: `python -m waitmark.llm JOB FOLDER [options]`."""

from waitmark.cli import main

if __name__ == "__main__":
    main(packages=["llm"])
