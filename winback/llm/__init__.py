"""Text operators for preparing language-model training data from a table of documents.

Tokenizing, quality rules and classifiers, near-duplicate and repeated-passage removal,
personal data and secret detection, language-model scoring and benchmark decontamination.
Every operator takes DataFrames and returns a DataFrame; functions that run inside Python
tasks travel with the job, so executors need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
