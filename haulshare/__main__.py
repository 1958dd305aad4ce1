"""CLI entry point for ``python -m haulshare`` and ``spark-submit``."""

from haulshare.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
