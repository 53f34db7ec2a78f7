"""Prebuilt pipelines, one package per domain.

Each package has DataFrame transformations and a ``jobs`` module that runs them on the tables in a
data directory. Jobs that write output take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs that can be expressed in SQL have an equivalent query in ``sql/<job>.sql``.
"""
