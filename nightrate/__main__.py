"""CLI entry point for `python -m nightrate`."""

from nightrate.cli import main

if __name__ == "__main__":
    main()
