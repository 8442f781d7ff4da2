"""Entry point for ``python -m shelfscout`` and ``spark-submit``."""

from shelfscout.cli import main

if __name__ == "__main__":
    main()
