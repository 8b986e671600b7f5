"""Text corpus preparation for language model training: deduplication, filtering, scoring and mixing.

The operators take a DataFrame with ``doc_id`` and ``text`` columns and handle edge cases consistently:

- Null text is treated as empty, and long text is never truncated.
- Rows with the same ``doc_id`` and text are duplicates of one document and get the same result. Rows that
  share only their ``doc_id``, or have none, are separate documents.
- Other columns are ignored or passed through unchanged, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

from pyspark import cloudpickle

import postlane

# Ship this package's code with each task, so executors need numpy, pandas and pyarrow but not postlane installed.
cloudpickle.register_pickle_by_value(postlane)
