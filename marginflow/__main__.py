"""Entry point for `python -m marginflow` and `spark-submit`."""

from marginflow.cli import main

if __name__ == "__main__":
    main()
