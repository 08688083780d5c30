"""CLI entry point. Run ``python -m salesmill``, or pass this file to ``spark-submit``."""

from salesmill.cli import main

if __name__ == "__main__":
    main()
