"""sparkworks: a PySpark library of text, relational, graph, matrix, streaming
and machine-learning jobs expressed as DataFrame operators.

Every public function takes and returns Spark DataFrames (or a SparkSession
plus paths) so that Catalyst plans the work and it scales with the cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "streaming", "plans"]
