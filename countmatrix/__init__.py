"""countmatrix: Pareto normalization, reduction and clustering of sparse count
matrices (genes x cells) as Spark DataFrame jobs.

A matrix is held in long form, one row per stored (non-zero) entry, plus two
axis tables that list every row and column, including all-zero ones.  All
work is expressed with the DataFrame API so that Catalyst plans it; Python
runs inside tasks only for small dense linear algebra on bounded blocks.
"""

import sys

from pyspark import cloudpickle

# Functions run inside Python workers (grouped numpy steps, scatter) are
# shipped by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

from countmatrix.session import build_session, scratch_path

__all__ = ["build_session", "scratch_path"]
