"""Real-time shop analytics on Spark.

App logs and database change records go in; daily active devices, coupon-abuse
alerts, order lines joined to their orders and buyers, and dashboard reports come
out.  Every operator is a function from DataFrame to DataFrame built from Spark's
own expressions, so Catalyst plans it and the same code serves batch tables and
Structured Streaming sources.
"""

__version__ = "0.1.0"
