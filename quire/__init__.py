"""quire: batch and streaming text, rating and posting analytics on Spark DataFrames.

Three workloads share one package:

* common words — which non-stop words two corpora share most, scored by the
  smaller of the two counts;
* item recommendation — co-occurrence matrix times a user's rating vector;
* posting clustering — integer k-means over question-and-answer postings and a
  report on the clusters.

``operators`` holds DataFrame-in, DataFrame-out building blocks, ``functions``
column expressions, ``sources`` readers, parsers and writers, ``plans`` whole
jobs over a folder of tables, and ``streaming`` the incremental versions.
"""

__version__ = "0.1.0"
