"""CLI entry point for both ``python -m surveystar`` and ``spark-submit``."""

from surveystar.cli import main

if __name__ == "__main__":
    main()
