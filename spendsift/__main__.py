"""Entry point for ``python -m spendsift``."""

from spendsift.cli import main

main()
