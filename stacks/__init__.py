"""Library analytics on Spark: catalog, branch stock, lending and approvals.

Reports, audits, command batches and streams over the library tables, all
expressed as DataFrame plans.
"""

import sys

from pyspark import cloudpickle

# Python functions that run inside tasks (ordered folds, stream state) are
# shipped by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

from .model import Library, SCHEMAS, TABLES
from .sources import load_library

__all__ = ["Library", "SCHEMAS", "TABLES", "load_library"]
