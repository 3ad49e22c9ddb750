"""cilex: mine continuous-integration logs with Spark.

The library turns raw CI log records (Kafka topic rows, JSON-lines files or
search-index hits) into one token sequence per build artifact, trains
date-versioned word embeddings on that corpus, and reports, for every keyword
of every artifact, the words the model finds most similar.  Every step is a
plain DataFrame function, so a job is a chain of ``DataFrame.transform`` calls
that Catalyst plans as a whole.

Sub-packages:

* ``cilex.functions`` - column expressions (text rules, vector maths).
* ``cilex.sources``   - readers and writers (topic, files, snapshots, index, sinks).
* ``cilex.operators`` - table operators (records, corpus, vocabulary, model,
  neighbours, report, monitoring).
* ``cilex.plans``     - end-to-end jobs and the command-line entry point.
* ``cilex.streaming`` - Structured Streaming versions of the corpus, report and
  vocabulary jobs.
"""

import sys

__version__ = "0.1.0"

# Functions run inside Python workers (Arrow kernels) are shipped by value, so
# executors need no installed copy of this package.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
