"""Marketplace activity analytics on Spark.

Rankings of items and merchants around a sale day, buyer demographics,
user-merchant features and repeat-buyer models, all expressed as Spark
DataFrame plans so the work is distributed and optimised by Catalyst.
"""

__all__ = ["schemas", "session"]
