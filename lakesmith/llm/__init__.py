"""Operations that prepare text corpora for language-model training.

Their functions travel to executors by value, so Python workers need not have
this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
