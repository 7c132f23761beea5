"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables. Texts are processed whole. Work tables that cut a plan's
lineage are written to the folder named by ``spark.checkpoint.dir``.
"""
