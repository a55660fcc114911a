"""Business rule defaults and the size thresholds at which operators switch execution strategy."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# Default report time. Batch jobs never read the wall clock, which keeps runs reproducible;
# the CLI passes the current time explicitly.
DEFAULT_AS_OF = datetime(2026, 9, 1, 2, tzinfo=UTC)

# Days without a response after which an application needs a follow-up.
FOLLOW_UP_DAYS = 14

# A location longer than this is treated as a pasted private note and is not published.
MAX_PUBLIC_LOCATION_LENGTH = 80

# Tables and intermediate results are mostly repetitive text, which zstd compresses much better than Spark's default.
PARQUET_CODEC = "zstd"


@dataclass(frozen=True)
class ConfigurableLimit:
    """A size limit that can be overridden in the session config. It affects execution strategy, never results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A group with at most this many rows is never worth splitting across tasks.
SKEWED_GROUP_ROW_LIMIT = ConfigurableLimit("spark.hirefunnel.hotGroupRows", 250_000)

# A graph is contracted with joins until at most this many edges remain, then processed in a single task.
SINGLE_TASK_EDGE_LIMIT = ConfigurableLimit("spark.hirefunnel.taskGraphEdges", 1_000_000)

# A Markov chain is reduced with joins to at most this many distinct transitions, then solved as one linear system.
DIRECT_CHAIN_TRANSITION_LIMIT = ConfigurableLimit(
    "spark.hirefunnel.directChainTransitions", 4_000
)

# Number of partitions for new incremental state tables. An update reads only the affected partitions.
NUM_STATE_BUCKETS = ConfigurableLimit("spark.hirefunnel.stateBuckets", 16)
