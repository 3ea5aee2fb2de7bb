"""The attrition jobs and reports, composed from the operators.

Each module has two layers. Reusable steps take DataFrames and output paths. Query entry points
take ``(spark, data_dir)``, where ``data_dir`` holds the source tables; those that write output
also take an output folder, which defaults to a new scratch folder.

Each ``*_sql`` module holds the DuckDB reference queries that its Spark module is tested against.
"""
