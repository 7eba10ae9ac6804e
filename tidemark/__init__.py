"""tidemark: Spark jobs for data that changes over time.

Three families of jobs, each a set of composable ``DataFrame -> DataFrame``
operators:

* sessions -- pair ``open``/``close`` user events into sessions and total
  each user's hours per day (``tidemark.operators.sessions``);
* dimensions -- merge staging batches into a slowly changing dimension,
  overwriting type 1 and versioning type 2 attributes
  (``tidemark.operators.scd``);
* exchange rates -- validate fetched JSON answers, flatten them and keep a
  Parquet lake partitioned by base currency and logical date
  (``tidemark.operators.rates``).

``tidemark.plans`` wires the operators to tables on disk; every plan function
takes ``(spark, root)`` where ``root`` is the folder holding the input tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
