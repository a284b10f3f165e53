"""Text and embedding preprocessing for language model training data.

Nothing else in deedflow depends on this package. Its operators share three conventions:

* A *word* is a run of characters other than ASCII whitespace. Null text has no words.
* Input column names are passed as arguments. Other columns may have any name, but an output
  column overwrites a pass-through column of the same name.
* Intermediate results are written to ``spark.checkpoint.dir``, so losing an executor reruns only its tasks.
"""
