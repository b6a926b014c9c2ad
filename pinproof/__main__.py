"""Entry point for ``python -m pinproof`` and for ``spark-submit``."""

from pinproof.cli import main

if __name__ == "__main__":
    main()
