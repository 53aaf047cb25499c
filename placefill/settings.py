"""Source site definitions and tuning settings read from the Spark session."""

from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

BROADCAST_LIMIT_KEY = "spark.placefill.broadcast.maxBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024
NULL_TOKENS_KEY = "spark.placefill.csv.nullTokens"


@dataclass(frozen=True)
class Site:
    """A web directory, identified by the origin used to resolve its relative links."""

    origin: str

    @property
    def domain(self) -> str:
        """The domain that a link's host must contain to belong to this site."""
        return urlsplit(self.origin).netloc.removeprefix("www.")


DIRECTORY_SITE = Site("https://www.gids.example")
MEMBER_SITE = Site("https://www.leden.example")


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast table size in bytes, or -1 if the session disables automatic broadcast joins."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT)))


def null_tokens_enabled(spark: SparkSession) -> bool:
    """Return whether CSV values such as 'NA' and 'nan' are treated as missing. By default they are read as text."""
    return spark.conf.get(NULL_TOKENS_KEY, "false").lower() == "true"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
