"""Entry point for ``python -m tarnwell`` and ``spark-submit``."""

from tarnwell.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
