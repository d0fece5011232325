"""joinkit: inner equi-joins of text relations and counts of identical rows, on Spark.

The library reads two relations (CSV files or any DataFrame), joins them on a
column named at run time, counts identical joined rows and writes both results
as text.  It also keys, tags, hash-partitions and buckets relations so that
repeated joins need no shuffle, profiles join keys before a join is run, parses
landed CSV lines by their own headers, and keeps counts current over streams.

Every operator is a function from DataFrames to a DataFrame, planned by
Catalyst.  Nothing is collected to the driver.
"""

from joinkit.operators.counts import join_count, row_counts
from joinkit.operators.joins import bucketed_join, equi_join
from joinkit.operators.keyed import key_by, tagged_union
from joinkit.operators.partitioning import hash_partition, write_bucketed

__all__ = [
    "bucketed_join",
    "equi_join",
    "hash_partition",
    "join_count",
    "key_by",
    "row_counts",
    "tagged_union",
    "write_bucketed",
]
