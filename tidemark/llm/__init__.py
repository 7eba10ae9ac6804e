"""Jobs that prepare text and vectors for training language models.

Functions that run in Spark's Python workers travel with the job, so the
library need not be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
