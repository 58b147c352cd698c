"""tessera: Spark-native recommendation, tag prediction and frame detection jobs.

The package is a set of plain functions over DataFrames:

* ``sources``   - explicit-schema readers for the raw tables and CSV exports
* ``functions`` - Column expressions (key hashing, text cleaning, ranking maths)
* ``operators`` - reusable DataFrame operators (current ratings, similarity,
                  neighbour prediction, tag selection, detection decoding, throttling)
* ``plans``     - end-to-end jobs that take ``(spark, data_dir)`` and return a DataFrame
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
