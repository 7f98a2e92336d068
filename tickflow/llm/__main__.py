"""Entry point for ``python -m tickflow.llm``. Can also be passed to ``spark-submit``."""

from tickflow.llm.commands import main

if __name__ == "__main__":
    main()
