"""Small synthetic corpora with edge cases that every operator must handle."""

import base64
import random
from collections.abc import Iterable
from functools import cache

import tiktoken
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pointlab.llm.bpe import SPLIT_PATTERN
from pointlab.llm.queries import BATCH_RANK_FILE
from pointlab.llm.tasks import read_tokenizer_file
from pointlab.workspace import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "one",
    "It's 12,5 %; they'LL say we'd've\r\n\r\n  won't  ''s   x\x1c y\x85",
    "Ünïcödé 数字と文字、句読点。 🙂🙂 á \x00 end ",
    "before<|endoftext|>after <|endoftext|><|endoftext|> 's<|endoftext",
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id row size score Score n_tokens lang_pred token_ids decoded secrets digest signature class_id n_links"
    " bucket block shard rank query_id vector dimension language window tree node position branch formatted a.b"
    " runs collapsed start length period groups links number bitmap n_a count_sum slot slice cut"
).split()

# Generates texts from characters that tokenizers split on differently.
EDGE_CASE_TEXT_STRATEGY = strategies.lists(
    strategies.sampled_from([*"'' ststrevmld  \n\t\r1.!é字。 \x1c", "<|endoftext|>"])
    | strategies.characters(codec="utf-8"),
    max_size=40,
).map("".join)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with IDs starting at 0 and extra columns to test name collisions."""
    return with_conflicting_columns(
        create_small_df(spark, enumerate(texts), "doc_id BIGINT, text STRING")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    existing_columns = {name.lower() for name in df.columns}
    extra_columns = {
        name.lower(): name
        for name in CONFLICTING_COLUMN_NAMES
        if name.lower() not in existing_columns
    }
    return df.coalesce(3).select(
        "*", *(lit("mine").alias(name) for name in extra_columns.values())
    )


def generate_text(
    n_words: int, seed: int = 0, syllables: str = "ka lo mi ren tu sha vo ni pel da"
) -> str:
    """Generate random words of one to four syllables."""
    rng = random.Random(seed)
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by `doc_id`."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda row: row[0])
    ]


def make_private_key_cases() -> dict[str, tuple[str, str]]:
    """Return (input, expected redacted output) pairs for a fake private key in several formats."""
    begin = "-----BEGIN RSA PRIVATE KEY-----"
    end = "-----END RSA PRIVATE KEY-----"
    body = ["bWFkZSB1cA/+" * 5, "Zm9yIGEgdGVzdA" * 4, "b25seQ=="]
    encrypted = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B2C3D", "", *body]
    return {
        "plain": (
            "\n".join(["key", begin, *body, end, "done"]),
            "key\n[REDACTED]\ndone",
        ),
        "json": (
            '{"key": "' + "\\n".join([begin, *body, end]) + '\\n"}',
            '{"key": "[REDACTED]\\n"}',
        ),
        "yaml": (
            "\n    ".join(["key: |", begin, *body, end]) + "\nnext: 1",
            "key: |\n    [REDACTED]\nnext: 1",
        ),
        "encrypted": ("\r\n".join([begin, *encrypted, end]), "[REDACTED]"),
        "source code": (
            '"' + '" +\n  "'.join([begin, *body, end]) + '";',
            '"[REDACTED]";',
        ),
        "two on a line": (
            " ".join([begin, *body, end, "and", begin, *body, end]),
            "[REDACTED] and [REDACTED]",
        ),
        "cut off": (
            "\n  ".join([begin, *encrypted]) + " and so on",
            "[REDACTED] and so on",
        ),
        "cut off in json": ('"' + "\\n".join([begin, *body]) + '"}', '"[REDACTED]"}'),
    }


@cache
def get_batch_encoding() -> tiktoken.Encoding:
    """Return the encoding used for training batches, including the end-of-text token."""
    lines = map(bytes.split, read_tokenizer_file(BATCH_RANK_FILE).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    special_tokens = {"<|endoftext|>": len(ranks)}
    return tiktoken.Encoding(
        "batches",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
