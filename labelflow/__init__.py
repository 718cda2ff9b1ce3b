"""labelflow: prepare, profile, split, featurize, train on and evaluate labelled
text, image and embedding tables with Spark DataFrames.

Every operator is a function ``f(df, ...) -> DataFrame`` built from Spark SQL
expressions, so Catalyst can push filters and projections down to the scan and
whole-stage codegen runs the hot path in the JVM.  Python runs on executors only
where Spark has no built-in (image decoding and warping, matrix products over
vectors), always over Arrow batches.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's executor-side functions (pandas UDF bodies) by value, so
# Python workers need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
