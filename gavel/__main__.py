"""CLI entry point. Run ``python -m gavel --help`` for usage."""

from gavel.cli import main

main()
