"""Entry point for ``python -m voltwarden`` and ``spark-submit``."""

from voltwarden.cli import main

if __name__ == "__main__":
    main()
