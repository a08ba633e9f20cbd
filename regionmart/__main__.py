"""Entry point for running jobs with `python -m regionmart` or spark-submit."""

from regionmart.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
