"""Named queries over a data directory, each with the signature ``(spark, data_dir) -> DataFrame``.

Queries that write output run the underlying job in a new directory under ``spark.checkpoint.dir``,
which exists for the lifetime of the Spark application. To keep the files, call the job in
``riskloom.jobs`` with your own output directory.
"""
