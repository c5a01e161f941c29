"""Spark pipelines that load retail CSV files and workbooks into curated tables and reports."""

import sys

from pyspark import cloudpickle

from loadbay.datasets import DATASETS, ORDER_ITEMS, ORDERS, PRODUCTS, Dataset
from loadbay.lake import Lake

__all__ = ["DATASETS", "ORDERS", "ORDER_ITEMS", "PRODUCTS", "Dataset", "Lake"]

# Pickle task-side helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
