"""Jobs that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and a thin
``run_<job>(spark, root)`` wrapper that applies it to a stored table.
"""
