"""Text corpus preprocessing for language model training.

The operators take *documents*: any DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, they read no other columns, so extra columns cannot cause name collisions. Most scan their input more
than once, so materialize an expensive or nondeterministic DataFrame as a table first.
"""
