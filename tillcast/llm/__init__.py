"""Text corpus preprocessing for language model training: filtering, deduplication, mixing and tokenization."""

from pyspark import cloudpickle

import tillcast

# Serialise operator code with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(tillcast)
