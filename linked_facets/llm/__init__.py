"""Text corpus preprocessing for language model training.

The operators take a DataFrame with an integer id column and a text column (`doc_id` and `text` by
default) and follow these conventions:

- Texts are processed in full. Task memory scales with the task's longest text, not corpus size.
- Other columns pass through unchanged, unless overwritten by an output column of the same name.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written to the shared `spark.checkpoint.dir` directory, so losing an
  executor only requires rerunning its active tasks.
"""

from linked_facets.session import register_pickle_by_value

register_pickle_by_value(__name__)
