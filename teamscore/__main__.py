"""Entry point for ``python -m teamscore`` and ``spark-submit``."""

from teamscore.cli import main

if __name__ == "__main__":
    main()
