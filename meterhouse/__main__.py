"""Entry point for ``python -m meterhouse`` and spark-submit."""

from meterhouse.cli import main

if __name__ == "__main__":
    main()
