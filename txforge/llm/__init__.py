"""Text corpus preprocessing for language model training.

Operators take DataFrames of documents with at least `doc_id` and `text` columns. Unless stated
otherwise, words are delimited by ASCII whitespace and null text is treated as empty.
`queries` applies each operator to a data directory. Nothing else in the library depends on this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
