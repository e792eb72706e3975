"""Entry point for ``python -m sproutline`` and for ``spark-submit``."""

from sproutline.cli import main

if __name__ == "__main__":
    main()
