"""Named pipelines that run the library on a directory of stored tables.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame.
Plans that write output return the data they wrote. Unless given a directory, they create one under
``spark.checkpoint.dir``.
"""
