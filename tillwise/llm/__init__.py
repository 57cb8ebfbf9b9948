"""Text corpus preprocessing for language model training.

The operators read ``doc_id`` and ``text``, plus ``lang`` or ``source`` where documented. Unless a
docstring says otherwise:

* null text is treated as an empty string, and text is never truncated;
* every row is processed, including duplicates and rows with a null ``doc_id``;
* empty input produces an empty result with the usual schema;
* extra columns may have any name. Reports ignore them, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
