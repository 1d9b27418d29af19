"""Entry point for ``python -m orderflow`` and for ``spark-submit``."""

from orderflow.cli import main

if __name__ == "__main__":
    main()
