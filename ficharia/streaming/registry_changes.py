"""Keep the registry current from a stream of change batches.

The state is the versioned registry snapshot: version ``b + 1`` is the
registry after delivery batch ``b`` and version 0 is the starting registry. A
version stores the rows that its batch changed and what became of each change.
Each micro-batch stores its changes and applies all batches from the lowest it
holds in ascending order, reading the latest complete version below ``b + 1``
and overwriting version ``b + 1``, so a micro-batch replayed after a failure
rewrites the same versions and no batch is applied twice or skipped. Progress
is checkpointed by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ficharia.operators import registry as R
from ficharia.operators.requests import REGISTRY_FIELDS
from ficharia.session import compact


#: The registry with the change that last wrote each row (null for rows of the starting registry).
TRACED = StructType([StructField("change_seq", LongType())])
LOG = ("change_seq long, batch_no int, changed_at timestamp, op string, customer_id long, outcome string, reason string, "
       + ", ".join(f"{c} string" for c in REGISTRY_FIELDS))
