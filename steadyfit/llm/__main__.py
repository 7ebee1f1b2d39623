"""Entry point for `python -m steadyfit.llm`."""

from steadyfit.llm.cli import main

if __name__ == "__main__":
    main()
