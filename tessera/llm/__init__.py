"""Jobs that turn a raw document corpus into language-model training data.

Each module holds one job: a general operator on DataFrames and a thin
function of ``(spark, data_dir)`` that applies it to the ``documents`` table.
"""
