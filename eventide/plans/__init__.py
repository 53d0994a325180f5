"""The jobs: each public ``name(spark, tables_dir)`` reads a folder of tables and returns a DataFrame."""
