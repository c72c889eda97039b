"""Size limits that control how work is partitioned.

They do not affect exact results. Each can be overridden in the session config, for example
``spark.conf.set("spark.lurelens.sliceRows", 50000)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    """A Spark session config key and its default value."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the session that ``df`` belongs to, or the default."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Maximum requests listed in one row. A window with more is treated as a flood and split across multiple rows.
LIST_REQUESTS = Limit("spark.lurelens.listRequests", 20_000)

# Maximum rows of one group, such as a client or a scoring run, that a single task may sort.
SLICE_ROWS = Limit("spark.lurelens.sliceRows", 200_000)

# Maximum rows per join key in one task before the key is salted across multiple tasks.
SALT_ROWS = Limit("spark.lurelens.saltRows", 500)

# Maximum narrow rows, such as graph edges, that one Python task may hold in memory.
TASK_ROWS = Limit("spark.lurelens.taskRows", 1_000_000)

# Requests that one task sorts into windows. Each takes about 300 bytes; any that do not fit in memory spill to disk.
SORT_ROWS = Limit("spark.lurelens.sortRows", 500_000)

# Stored bytes per task for compute-heavy work, such as comparing vectors.
TASK_BYTES = Limit("spark.lurelens.taskBytes", 16 << 20)

# Stored bytes below which the overhead of a new stage outweighs the gain from parallelism.
TINY_BYTES = Limit("spark.lurelens.tinyBytes", 64 << 10)

# Maximum row count and total bytes for a broadcast join.
BROADCAST_ROWS = Limit("spark.lurelens.broadcastRows", 500_000)
BROADCAST_BYTES = Limit("spark.lurelens.broadcastBytes", 48 << 20)

# Maximum total vector elements to broadcast for a search. Larger inputs are compared block by block.
BROADCAST_NUMBERS = Limit("spark.lurelens.broadcastNumbers", 12_000_000)

# Maximum total vector elements that one Python task may hold for each side of a search.
TASK_NUMBERS = Limit("spark.lurelens.taskNumbers", 3_000_000)

# Vectors per side in one block of the distance matrix.
BLOCK_VECTORS = Limit("spark.lurelens.blockVectors", 2_048)

# Maximum cells in a vector index. One pivot per cell is broadcast.
MAX_CELLS = Limit("spark.lurelens.maxCells", 4_096)
