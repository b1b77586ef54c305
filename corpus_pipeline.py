"""Turn raw documents into training batches: filter by language, deduplicate, mask secrets, and pack.

Each stage reads the full output of the previous stage. Results are materialized as Parquet in shared
storage, so losing an executor only reruns tasks of the current stage. Every stage except the last
preserves its input columns, regardless of their names. Empty input produces empty output in every stage.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from pointlab.llm.jaccard_join import drop_near_duplicates
from pointlab.llm.language_id import keep_identified, train_identifier
from pointlab.llm.packing import pack_documents
from pointlab.llm.queries import BATCH_RANK_FILE, read_corpus
from pointlab.llm.secret_scan import redact_secrets
from pointlab.llm.tasks import temp_column_name
from pointlab.sources.files import output_folder
from pointlab.workspace import (
    new_scratch_path,
    session_setting,
    temporary_tables,
    materialize_parquet,
)

# The operators process 1 MB of text at a time, so Spark's much larger default Arrow batches would waste memory.
ARROW_BATCHES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_arrow_batch_limit(stage: Stage) -> Stage:
    """Set `ARROW_BATCHES` on the session. It is not restored, because the stage's result is evaluated lazily."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(*ARROW_BATCHES)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_arrow_batch_limit
def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised by an identifier trained on the corpus's labels.

    Texts that are null, empty or contain no letters are dropped. Unlabelled documents can still pass,
    and a corpus with no labels loses only those texts. Texts are classified without truncation, and
    duplicate rows get the same result.
    """
    return keep_identified(docs, train_identifier(docs))


@_with_arrow_batch_limit
def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest `doc_id` per group of exact and near duplicates, including identical rows.

    Texts are compared in full. Texts with no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


@_with_arrow_batch_limit
def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every secret in texts of any length and update `n_chars`.

    All rows are kept, including duplicates. Rows with no secrets, including null and empty texts, are unchanged.
    """
    original_text_col = temp_column_name()
    masked_df = redact_secrets(docs.withColumn(original_text_col, col("text")))
    n_chars = when(col("text") != col(original_text_col), length("text")).otherwise(
        col("n_chars")
    )
    return masked_df.withColumn("n_chars", n_chars).drop(original_text_col)


@_with_arrow_batch_limit
def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return its `token_ids` sequences with their batch and slot.

    Long texts are split, null or empty texts produce only the end token, and duplicate rows are all packed.
    """
    return pack_documents(docs, BATCH_RANK_FILE)


STAGES = [
    ("language_id", filter_by_language),
    ("jaccard_join", deduplicate_documents),
    ("secret_scan", mask_secrets),
    ("packing", pack_into_batches),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_path: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and write one row per packed sequence.

    The output contains the token ids of the masked texts and is written to `output_path`, which defaults
    to a new path in shared storage. When the run ends, the intermediate tables (some of which contain
    unmasked text) are deleted and the session's original Arrow batch size is restored.
    """
    docs = read_corpus(spark, sf_dir)
    output_path = output_path or new_scratch_path(spark, "batches")
    *cleaning_stages, (_, packing_stage) = STAGES
    with (
        output_folder(spark, output_path) as target_path,
        temporary_tables(spark, "pipeline"),
        session_setting(spark, *ARROW_BATCHES),
    ):
        for name, stage in cleaning_stages:
            docs = materialize_parquet(stage(spark, docs, sf_dir), name)
        packing_stage(spark, docs, sf_dir).write.parquet(target_path)
    return spark.read.parquet(output_path)
