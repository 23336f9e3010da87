"""Batch queries and jobs, each a function of ``(spark, source)`` that returns a DataFrame.

``source`` is a warehouse directory. Jobs also take ``target``, the warehouse they publish to;
if it is omitted, they publish to a temporary directory that lasts as long as the Spark application.
The ``sql`` directory holds independent reference implementations in DuckDB SQL, used by the tests.
"""
