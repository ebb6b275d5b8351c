"""The jobs: end-to-end plans from input tables to stored results, one package per subject.

A job takes the session and its input, usually a ``data_dir`` with one ``NAME.parquet`` per table,
and returns its main result. Jobs that store something also take an ``output_dir``; see
``millrace.workspace.Workspace`` for what happens without one.
"""
