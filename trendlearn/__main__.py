"""Entry point for ``python -m trendlearn`` and for ``spark-submit``."""

from trendlearn.cli import main

if __name__ == "__main__":
    main()
