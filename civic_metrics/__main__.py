"""CLI entry point. Run `python -m civic_metrics`, or pass this file to spark-submit."""

from civic_metrics.cli import main

if __name__ == "__main__":
    main()
