"""Tables that are updated incrementally, from a stream or from batches of a growing table.

Uploads can be days late, duplicated or out of order, and none may be lost. A watermark would drop late data, and
streaming state without one grows unbounded. Most of these jobs therefore keep their state in Parquet
tables and look up only the keys affected by each batch. Spark's state store is used where state
stays small: for open sessions and the point status map.
"""
