"""Entry point for ``python -m studytrail`` and for spark-submit."""

from studytrail.cli import main

if __name__ == "__main__":
    main()
