"""A Spark warehouse for insurance policy lapses, from landing files to a validated star schema."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
