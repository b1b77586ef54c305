"""Queries that run the operators on the full `documents`, `embeddings` and `conversations` tables of a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    format_string,
    get,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from pointlab.llm.alignment import align_tokens
from pointlab.llm.bpe import PACKED_ID, decode, encode
from pointlab.llm.chat import format_conversations, masked_texts, parse_turns
from pointlab.llm.jaccard_join import similarity_classes
from pointlab.llm.language_id import identify_language, train_identifier
from pointlab.llm.nearest_neighbours import build_index, search_index
from pointlab.llm.ngram_model import train_model
from pointlab.llm.ngram_scoring import score_texts
from pointlab.llm.packing import pack_documents
from pointlab.llm.pair_index import PairIndex
from pointlab.llm.periodic_runs import collapse_runs
from pointlab.llm.secret_scan import BASE_RULES, find_secrets
from pointlab.llm.sharding import ShardTree
from pointlab.llm.token_counts import count_tokens
from pointlab.llm.top_k import top_inner_products
from pointlab.sources.files import repartition_small_scan
from pointlab.sources.tables import table_path

# Vocabulary files, relative to the directory set by the TOKENIZER_DIR environment variable.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
BATCH_RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 1_024
N_SHARDS = 8
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
QUERY_FILTER = "vec_id % 50 = 0"


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the `documents` table."""
    return repartition_small_scan(
        spark.read.parquet(table_path(data_dir, "documents")), "doc_id"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network, holding out a third of the corpus from training."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", _is_held_out(3))
    model = train_identifier(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    encoded = encode(read_corpus(spark, data_dir), RANK_FILE, packed=True)
    return decode(encoded, RANK_FILE).select(
        "doc_id",
        (length("token_ids") / PACKED_ID.itemsize).cast("bigint").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into batches, returning the batch, slot and token ids of each sequence."""
    return pack_documents(read_corpus(spark, data_dir), BATCH_RANK_FILE)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search a graph index for the five approximate nearest neighbours of every 50th id, by cosine similarity."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return search_index(build_index(vectors), vectors.filter(QUERY_FILTER))


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model, holding out a fifth of the corpus from training.

    `score` is dominated by text length, so use `score_per_token` for ranking and filtering.
    """
    docs = read_corpus(spark, data_dir)
    model = train_model(docs.filter(~_is_held_out(5)))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    score_cols = "base_score", "score", expr("score / n_tokens AS score_per_token")
    return score_texts(docs, model).select(
        "doc_id",
        _is_held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        *score_cols,
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return similarity_classes(read_corpus(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the `TOKEN_LIMIT` context length."""
    return count_tokens(read_corpus(spark, data_dir), TOKENIZER_FILE).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top five embeddings by integer inner product for every 50th id."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return top_inner_products(vectors, vectors.filter(QUERY_FILTER))


def metadata_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum, across `N_SHARDS` shards balanced by byte size.

    `law` names the balancing metric. Changing the shard count changes the tree, so `grown_shard` is left null.
    """
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    docs = spark.read.parquet(table_path(data_dir, "documents")).select(
        "doc_id", "text", *SHARD_DIMENSIONS, checksum
    )
    return (
        ShardTree(docs, SHARD_DIMENSIONS, n_shards=N_SHARDS)
        .manifest()
        .selectExpr(
            "doc_id",
            "size",
            "text_crc32",
            "'bytes' AS law",
            "shard",
            "slot",
            "int(NULL) AS grown_shard",
        )
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations of each document and score its token links by corpus-wide frequency."""
    aligned = align_tokens(read_corpus(spark, data_dir), TOKENIZER_FILE, PIECE_FILE)
    digest = (
        when(col("n_groups") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    index = PairIndex.build(
        aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links")
    )
    return index.scored_documents().select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
        "doc_count_sum",
    )


def digest_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, longest run, and digests of its runs and collapsed text."""
    longest_run = get(
        "runs", array_position("runs.length", array_max("runs.length")).cast("int") - 1
    )
    lines = transform(
        "runs",
        lambda run: format_string(
            "%s,%s,%s\n", run["start"], run["length"], run["period"]
        ),
    )
    return (
        collapse_runs(docs.select("doc_id", "text"))
        .withColumn("longest", longest_run)
        .select(
            "doc_id",
            size("runs").cast("bigint").alias("n_runs"),
            "longest.*",
            expr("1000 * longest.length div longest.period").alias("exponent_milli"),
            sha2(array_join(lines, ""), 256).alias("runs_sha256"),
            sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def digest_formatted_chats(turns: DataFrame) -> DataFrame:
    """Format conversations, then compute digests of the turns and loss span text parsed back from the result."""
    parsed = format_conversations(turns).select(
        "conv_id",
        length("formatted").cast("bigint").alias("formatted_chars"),
        parse_turns(col("formatted")).alias("turns"),
        array_join(masked_texts(col("formatted"), col("loss_spans")), "").alias(
            "trained"
        ),
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _is_held_out(n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1)
