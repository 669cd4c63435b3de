"""CLI entry point. Run ``python -m tickerloom`` or pass this file to ``spark-submit``."""

from tickerloom.cli import main

if __name__ == "__main__":
    main()
