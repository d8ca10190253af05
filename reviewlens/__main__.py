"""Entry point for `python -m reviewlens` and spark-submit."""

from reviewlens.cli import main

if __name__ == "__main__":
    main()
