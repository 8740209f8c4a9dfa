"""Entry point for `python -m duebook` and for `spark-submit duebook/__main__.py`."""

import sys

from duebook.cli import main

if __name__ == "__main__":
    sys.exit(main())
