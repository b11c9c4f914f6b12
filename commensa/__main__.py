"""Entry point for ``python -m commensa`` and ``spark-submit``."""

from commensa.cli import main

if __name__ == "__main__":
    main()
