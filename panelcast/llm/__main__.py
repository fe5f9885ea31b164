"""Command line: ``python -m panelcast.llm <job> --input <folder> [--result <folder>]``."""

from panelcast.cli import main
from panelcast.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
