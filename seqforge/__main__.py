"""Entry point for `python -m seqforge` and for `spark-submit`."""

import sys

from seqforge.cli import main

if __name__ == "__main__":
    sys.exit(main())
