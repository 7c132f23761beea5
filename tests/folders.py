"""Where the test tables live: ``TEST_DATA_DIR`` holds sf0.001, sf0.01, sf0.1 and odd."""

from __future__ import annotations

import os


def data_dir(scale: str = "sf0.01") -> str:
    """The folder of one set of test tables; TEST_DATA_DIR must be set."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
