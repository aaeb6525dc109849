"""Demand forecasting and shopper segmentation for food-ordering data, on Spark.

Every operator takes DataFrames and returns a DataFrame that answers for all
keys at once: all series, all shoppers, all requests. The packages are

- ``sources``: declared input schemas, table readers and the versioned table store;
- ``functions``: column expressions (week arithmetic, day parts, rounding);
- ``operators``: the relational and model-fitting building blocks;
- ``plans``: end-to-end jobs that read the input tables and run the operators;
- ``streaming``: Structured Streaming versions of the incremental reports.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

import sys

from pyspark import cloudpickle

# Python functions that run inside tasks (model fits, vector assembly) travel
# with their code, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
