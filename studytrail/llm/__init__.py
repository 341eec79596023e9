"""Operators that turn raw documents, pages and chats into training data for language models."""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
