"""Language identification with a byte-level CNN trained on the corpus's own labels."""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    sqrt,
    struct,
    substring,
    transform,
    xxhash64,
)

from pointlab.functions.planning import pushdown_barrier
from pointlab.llm.arrays import ragged_indices
from pointlab.llm.byte_cnn import PADDING, STRIDE, WINDOW, Network, train
from pointlab.llm.tasks import (
    flatten_to_bytes,
    temp_column_name,
    sanitize_text,
    with_computed_columns,
)
from pointlab.operators.joins import lookup_join
from pointlab.workspace import checkpointed

UNDETERMINED = "und"
LETTER = r"\p{L}"


class LanguageIdentifier(NamedTuple):
    """A trained language classifier and its class labels. `network` is None if `languages` is empty."""

    languages: tuple[str, ...]
    network: Network | None


def train_identifier(
    docs: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    max_windows: int = 40_000,
    steps: int = 1_200,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a language classifier on at most `max_windows` byte windows sampled from the labelled texts.

    Windows are drawn from any position in any text. Each language is sampled in proportion to the
    square root of its size, which boosts low-resource languages without overweighting label noise.
    Sampling is based on a hash of the text, so the model does not depend on row order or
    partitioning, and identical windows are deduplicated. Rows with a null label or no letters are
    skipped; if no rows remain, the model has no languages.
    """
    sample = _sample_windows(docs, text, label, max_windows, seed).toArrow()
    if not len(sample):
        return LanguageIdentifier((), None)
    languages, labels = np.unique(sample["language"].to_numpy(), return_inverse=True)
    data, offsets = flatten_to_bytes(sample["window"].combine_chunks())
    windows = _extract_windows(data, offsets[:-1], offsets[1:])
    return LanguageIdentifier(tuple(languages), train(windows, labels, steps, seed))


def identify_language(
    docs: DataFrame, model: LanguageIdentifier, *, text: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred` and its `score` in [0, 1], replacing any columns with those names.

    Class probabilities are averaged over all windows of the full text, weighted by letter count, so
    the score approximates the fraction of the text in the predicted language. Ties go to the language
    that sorts first. Null texts and texts with no letters get `und` with score 0, as do all texts if
    the model has no languages. Duplicate rows are preserved, and empty input produces empty output.
    """
    return with_computed_columns(
        docs,
        sanitize_text(text),
        "lang_pred STRING, score DOUBLE",
        partial(_predict, model),
    )


def keep_identified(
    docs: DataFrame,
    model: LanguageIdentifier,
    *,
    text: str = "text",
    min_score: float = 0.4,
) -> DataFrame:
    """Return the unmodified rows whose predicted language is not `und` and scores at least `min_score`.

    The default threshold keeps texts split evenly between two languages and drops more ambiguous ones.
    If the model has no languages, every text that contains a letter is kept.
    """
    if not model.languages:
        return docs.filter(sanitize_text(text).rlike(LETTER))
    row_column = temp_column_name()
    predictions = identify_language(
        docs.select(struct("*").alias(row_column), text), model, text=text
    )
    return predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select(f"{row_column}.*")


def _sample_windows(
    docs: DataFrame, text: str, label: str, max_windows: int, seed: int
) -> DataFrame:
    labelled = docs.select(
        col(label).cast("string").alias("language"), sanitize_text(text).alias("text")
    )
    labelled = labelled.filter(col("language").isNotNull() & col("text").rlike(LETTER))
    n_bytes = octet_length("text")
    window_counts = checkpointed(
        labelled.groupBy("language").agg(
            F.sum(ceil(n_bytes / STRIDE)).alias("n_windows")
        )
    )
    sample_rate = (
        max_windows
        / (window_counts.agg(F.sum(ceil(sqrt("n_windows")))).first()[0] or 1)
        / sqrt("n_windows")
    )
    starts = F.filter(
        sequence(lit(0), n_bytes - 1, lit(STRIDE)),
        lambda start: xxhash64("lot", start) / 2.0**64 + 0.5 <= sample_rate,
    )
    windows = transform(starts, lambda start: substring("bytes", start + 1, WINDOW))
    return (
        lookup_join(labelled, window_counts, ["language"])
        .select(
            "*",
            pushdown_barrier(
                {
                    "lot": xxhash64("text", lit(seed)),
                    "bytes": col("text").cast("binary"),
                }
            ),
        )
        .select("language", explode(windows).alias("window"))
        .distinct()
        .orderBy(xxhash64("window"), "window", "language")
        .limit(max_windows)
    )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    """Extract the byte windows at `starts`, lowercasing A-Z and padding past the end of each text."""
    lowercased = np.frombuffer(data.tobytes().lower() + bytes(WINDOW), np.uint8)
    windows = sliding_window_view(lowercased, WINDOW)[starts]
    windows[np.arange(WINDOW) >= (text_ends - starts)[:, None]] = PADDING
    return windows


def _predict(model: LanguageIdentifier, texts: pa.Array) -> list[pa.Array]:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    rows_with_letters = np.flatnonzero(
        pc.match_substring_regex(texts, LETTER).to_numpy(zero_copy_only=False)
    )
    if model.languages and len(rows_with_letters):
        data, offsets = flatten_to_bytes(texts.take(rows_with_letters))
        text_idx, window_idx = ragged_indices(-(-np.diff(offsets) // STRIDE))
        windows = _extract_windows(
            data, offsets[text_idx] + window_idx * STRIDE, offsets[text_idx + 1]
        )
        stride_bytes = windows[:, :STRIDE]
        is_letter = (stride_bytes >= ord("a")) & (stride_bytes <= ord("z")) | (
            stride_bytes >= 0x80
        ) & (stride_bytes != PADDING)
        weighted_probs = model.network.probabilities(windows) * is_letter.sum(
            axis=1, keepdims=True
        )
        weighted_probs = np.add.reduceat(
            weighted_probs, np.flatnonzero(window_idx == 0)
        )
        predictions[rows_with_letters] = np.array(model.languages, object)[
            weighted_probs.argmax(axis=1)
        ]
        scores[rows_with_letters] = weighted_probs.max(axis=1) / weighted_probs.sum(
            axis=1
        )
    return [pa.array(predictions, pa.string()), pa.array(scores)]
