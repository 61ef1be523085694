"""School records analytics on Spark.

Fee ledger balances and repair, academic rankings, role-scoped rosters, bulk
lifecycle jobs (promotion, transfer, deletion) and change-feed streaming, all
written as DataFrame-to-DataFrame operators.

Layout:

* ``sources``   -- declared schemas, table loading, snapshot and JSON sinks
* ``functions`` -- column expressions shared by the operators
* ``operators`` -- the DataFrame operators, grouped by domain
* ``plans``     -- jobs that read a table folder, run operators and publish results
* ``streaming`` -- Structured Streaming jobs over the change and payment feeds
"""

__version__ = "0.1.0"
