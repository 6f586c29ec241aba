"""tidewater: text, traffic, ranking, sampling, clustering and stream analytics on Spark.

Every operator is a plain function that takes and returns DataFrames (or, for
iterative clustering, a small result object holding bounded driver-side state).
The caller owns the SparkSession.  Sub-packages:

* ``sources``   - readers and writers for line-oriented files and their typed forms
* ``functions`` - Column expressions shared by the operators (tokens, numbers, vectors)
* ``operators`` - text, statistics, ranking, sampling, profile and clustering operators
* ``streaming`` - Structured Streaming jobs (tracked posts, windowed and trending tags)
* ``plans``     - whole jobs and named queries over tables, composed from the above
"""

__version__ = "0.1.0"
