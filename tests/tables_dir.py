"""Where the tests find their tables."""

import os


def data_root() -> str:
    """The folder that holds the sf0.001, sf0.01, sf0.1 and odd tables."""
    return os.environ["TEST_DATA_DIR"]
