"""Turn raw documents into training tokens: filter, deduplicate, mix and encode.

Each stage consumes the full output of the previous stage. All stages but the last preserve the input schema. See the
operator each stage calls for its handling of nulls, empty texts, ties and duplicate rows. Empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession

from hirefunnel.llm.byte_bpe import ByteBpe, encode_documents
from hirefunnel.llm.exact_duplicates import drop_exact_duplicates
from hirefunnel.llm.mixing import mix, repeating_weights
from hirefunnel.llm.near_duplicates import drop_near_duplicates
from hirefunnel.llm.quality import drop_low_quality
from hirefunnel.llm.queries import SOURCE_WEIGHTS, read_table, with_token_digests
from hirefunnel.storage.scratch import new_scratch_path, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents that share at least 80% of their five-word shingles and keep the smallest id per cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the target source weights. Copies keep the original id."""
    return mix(docs, repeating_weights(*SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids and add digests of the ids and of the decoded bytes."""
    return with_token_digests(
        encode_documents(docs, ByteBpe.from_file(), round_trip=True)
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each output to shared storage.

    A stage's scratch tables are deleted when that stage ends. Intermediate outputs are deleted when the run ends.
    """
    docs = read_table(spark, sf_dir)
    output_path = new_scratch_path(spark, "corpus")
    with scratch_scope():
        paths = [
            *(new_scratch_path(spark, name) for name, _ in STAGES[:-1]),
            output_path,
        ]
        for (_, stage), path in zip(STAGES, paths):
            with scratch_scope():
                result = stage(spark, docs, sf_dir)
                result.write.parquet(path)
            docs = spark.read.schema(result.schema).parquet(path)
    return docs
