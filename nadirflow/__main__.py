"""Entry point for `python -m nadirflow` and for spark-submit."""

from nadirflow.cli import main

if __name__ == "__main__":
    main()
