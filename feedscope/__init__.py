"""feedscope: topic analytics on social-media feeds, built as Spark DataFrame jobs.

The library decodes captured event streams and broker records, cleans post
text, labels posts with the topics of a served model (in batch or with
Structured Streaming), keeps the latest version of every post in a keyed
store and answers dashboard questions such as trending terms, topic
breakdowns and rare topics.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers by value, so executors run
# the UDFs and stateful functions without the package being installed there.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
