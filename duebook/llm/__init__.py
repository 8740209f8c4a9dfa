"""Operators that prepare text for training language models. Nothing else in the library depends on them.

All operators follow these conventions, in addition to any they document themselves:

- A document consists of a `doc_id` and its `text`. Null text is treated as empty, and input text is never truncated.
- Row-wise operators (`with_*`) preserve all rows and columns, and overwrite any existing column with the same name as
  an output column. Other operators read only the columns they specify, so extra columns cannot cause name collisions.
- Empty inputs produce empty results with the usual schema.
- Intermediate results are materialized as Parquet in the shared checkpoint directory, and all pseudo-random choices
  are hashes of the data, so tasks retried after an executor failure produce the same output.
"""
