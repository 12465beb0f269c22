"""Entry point for `python -m mendwork` and `spark-submit`."""

from mendwork.cli import main

if __name__ == "__main__":
    main()
