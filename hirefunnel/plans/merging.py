"""Jobs that merge observations into one record per opening and audit the results."""

from pyspark.sql import DataFrame, SparkSession

from hirefunnel.analytics import merge_audit
from hirefunnel.functions.locations import remote_flag
from hirefunnel.operators import survivorship
from hirefunnel.operators.resolution import resolve, with_match_keys
from hirefunnel.sources.observations import LINE_KEY, read_observations


def build_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match keys and remote flag for each observation."""
    keyed_df = with_match_keys(read_observations(spark, data_dir))
    return keyed_df.select(
        *LINE_KEY, "exact_key", "match_prefix", remote_flag("location").alias("remote")
    )


def resolve_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each observation to an opening and report which match rule applied."""
    return resolve(read_observations(spark, data_dir), keep=LINE_KEY).rows.select(
        *LINE_KEY, "entity_key", "decision"
    )


def merge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per opening using per-field survivorship rules."""
    return survivorship.merge(read_observations(spark, data_dir)).drop("first_seen")


def field_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each merged value to its source line, which is where an incorrect value must be fixed."""
    return survivorship.trace_fields(read_observations(spark, data_dir))


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merged records whose observations conflict on role, location, date or status."""
    return merge_audit.find_field_conflicts(read_observations(spark, data_dir))


def key_drift_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merged records whose external key would differ from their entity key or would not be unique."""
    return merge_audit.key_drift(read_observations(spark, data_dir))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the overlap between sources and the number of duplicates merged."""
    return merge_audit.source_overlap(read_observations(spark, data_dir))
