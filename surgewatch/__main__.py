"""Entry point for `python -m surgewatch` and for spark-submit."""

from surgewatch.cli import main

if __name__ == "__main__":
    main()
