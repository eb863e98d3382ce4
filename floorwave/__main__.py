"""Command-line entry point; also the application file to pass to ``spark-submit``."""

from floorwave.cli import main

if __name__ == "__main__":
    main()
