"""Whole jobs: ``job(spark, data_dir) -> DataFrame`` over the stored tables in
``data_dir``.  Each composes operators; ``*_SQL`` constants beside them state
the same result in plain SQL over the same tables, for testing."""
