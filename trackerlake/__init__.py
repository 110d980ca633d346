"""Issue-tracker analytics on Spark.

Turns landed JSON pages of issues and pull requests into typed records, keeps
their change history as a type-2 slowly changing dimension, checks its quality
and computes dashboard reports. Every operator is a function from DataFrame to
DataFrame built from Spark built-ins; jobs in ``trackerlake.plans`` read a
folder of tables and run them.
"""

__all__ = ["schemas", "session"]
