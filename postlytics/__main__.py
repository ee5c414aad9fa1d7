"""Entry point for ``python -m postlytics`` and ``spark-submit``."""

from postlytics.cli import main

if __name__ == "__main__":
    main()
