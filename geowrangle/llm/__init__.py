"""Operators that prepare text and embedding corpora for language-model training.

Each module holds one operator with its general interface and the job that
applies it to a folder of tables. Text work runs in Arrow batches inside Spark
tasks; everything that meets across documents meets in a Spark shuffle.
"""
