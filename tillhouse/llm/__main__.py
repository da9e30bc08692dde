"""CLI entry point for the corpus jobs: `python -m tillhouse.llm`."""

import sys

from tillhouse.cli import main

if __name__ == "__main__":
    sys.exit(main(packages=["llm"]))
