"""Command-line entry point. See ``python -m foldwise --help``."""

from foldwise.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
