"""Entry point for `python -m shelfrank`."""

from shelfrank.cli import main

main()
