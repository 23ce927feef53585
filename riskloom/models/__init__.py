"""Fitting, scoring, logging and staging of the default-risk models."""

import sys

from pyspark import cloudpickle

# Pickle this package by value into task closures, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
