"""Entry point of the corpus CLI, for `python -m snaptrail.llm` and `spark-submit`."""

from snaptrail.llm.cli import main

if __name__ == "__main__":
    main()
