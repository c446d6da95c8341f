"""Entry point for `python -m tiffin` and `spark-submit tiffin/__main__.py`."""

import sys

from tiffin.cli import main

sys.exit(main())
