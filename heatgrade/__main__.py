"""Entry point for `python -m heatgrade` and `spark-submit`."""

from heatgrade.cli import main

if __name__ == "__main__":
    main()
