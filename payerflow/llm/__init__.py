"""Operators that clean, deduplicate, score, mix and tokenise text corpora.

Every operator takes and returns DataFrames; :mod:`payerflow.llm.queries`
applies them to the tables of a corpus folder.  Code that runs in Python
workers is shipped with the task, so the workers need not have this package
installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
