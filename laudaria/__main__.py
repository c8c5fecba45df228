"""Entry point for `python -m laudaria` and for `spark-submit`."""

from laudaria.cli import main

main()
