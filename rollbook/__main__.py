"""CLI entry point for ``python -m rollbook``, also usable as the ``spark-submit`` application file."""

from rollbook.cli import main

if __name__ == "__main__":
    main()
