"""CLI entry point: ``python -m larder <job> --source-dir DIR [--warehouse-dir DIR] ...``."""

from larder.cli import main

if __name__ == "__main__":
    main()
