"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1 derived from its code point, so any script works
without a predefined alphabet. A trigram *binds* its letters: their vectors are rotated by position
and multiplied. A text *bundles* its trigrams by summing their vectors, each weighted by the binary
logarithm of its count so that repeated words do not dominate. A language's prototype bundles all
its texts, and a text is assigned the language whose prototype has the highest cosine similarity.

All sums are over integers, so the fitted model does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from habitmill.llm.arrays import matrix_to_list_array, parent_indices, splitmix64
from habitmill.llm.batches import Batches, slice_batches, with_computed_columns
from habitmill.llm.characters import to_code_points

UNDETERMINED = "und"
NGRAM_LENGTH = 3
CODE_POINT_BITS = 21
NGRAM_BATCH_SIZE = 1024
MAX_LANGUAGES = 1000


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one row of ``prototypes`` for each of the sorted ``languages``."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred`` and ``score``, the cosine similarity to its prototype clipped at 0.

        Uses the full text and no other columns. Texts that are null or contain no letters get
        ``und`` with score 0, as does every text if the model has no languages. Ties go to the first
        language in sort order. All rows are preserved, including duplicates, and existing columns
        with these two names are overwritten. Empty input returns an empty result.
        """
        return with_computed_columns(
            docs, self._nearest, [text_col], "lang_pred string, score double"
        )

    def _nearest(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        labels = pa.array([*self.languages, UNDETERMINED])
        best_idx = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            dimensions = self.prototypes.shape[1]
            profiles = bundle_trigrams(
                texts, np.arange(len(texts)), len(texts), dimensions
            )
            similarities = _l2_normalize(profiles) @ _l2_normalize(self.prototypes).T
            best_idx = np.where(
                profiles.any(axis=1), similarities.argmax(axis=1), best_idx
            )
            scores = similarities.max(axis=1).clip(0, 1)
        return labels.take(best_idx), scores


def fit_languages(
    docs: DataFrame,
    dimensions: int = 2048,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit one prototype per language by bundling all of its texts.

    Rows with a null language or no letters are ignored, and duplicate rows count each time. Empty
    input returns a model with no languages. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` distinct languages.
    """
    examples = docs.select(text_col, col(lang_col).cast("string")).toDF("text", "lang")
    examples = examples.dropna(subset="lang")
    language_rows = examples.select("lang").distinct().take(MAX_LANGUAGES + 1)
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"{lang_col} has over {MAX_LANGUAGES} values; is it the language?"
        )
    languages = sorted(row.lang for row in language_rows)

    def compute_partial_prototypes(batches: Batches) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), dimensions))
        for batch in slice_batches(batches, "text"):
            language_idx = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            totals += bundle_trigrams(
                batch["text"], language_idx, len(languages), dimensions
            )
        nonzero_idx = np.flatnonzero(totals.any(axis=1))
        yield pa.record_batch(
            {
                "language": nonzero_idx,
                "profile": matrix_to_list_array(totals[nonzero_idx]),
            }
        )

    prototype_sums = (
        examples.mapInArrow(
            compute_partial_prototypes, "language long, profile array<double>"
        )
        .select("language", posexplode("profile"))
        .groupBy("language", "pos")
        .agg(F.sum("col"))
        .toArrow()
    )
    language_idx, dimension_idx, values = (
        column.to_numpy() for column in prototype_sums.columns
    )
    prototypes = np.zeros((len(languages), dimensions))
    prototypes[language_idx, dimension_idx] = values
    fitted_idx = np.flatnonzero(prototypes.any(axis=1))
    return LanguageModel(
        tuple(languages[index] for index in fitted_idx), prototypes[fitted_idx]
    )


def letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a deterministic pseudorandom vector of +1 and -1 for each code point."""
    hashes = splitmix64(
        code_points.astype(np.int64)[:, None] << 32 | np.arange(-(-dimensions // 64))
    )
    return 1 - 2 * np.unpackbits(hashes.view(np.uint8), axis=1, count=dimensions).view(
        np.int8
    )


def bundle_trigrams(
    texts: pa.Array, profile_idx: np.ndarray, num_profiles: int, dimensions: int
) -> np.ndarray:
    """Sum each text's weighted trigram vectors into the profile given by ``profile_idx``."""
    trigrams, trigram_idx, text_idx, counts = _count_trigrams(texts)
    log_counts = np.frexp(counts)[1]
    totals = np.zeros((num_profiles, dimensions))
    for start in range(0, len(trigrams), NGRAM_BATCH_SIZE):
        vectors = _bind_trigrams(trigrams[start : start + NGRAM_BATCH_SIZE], dimensions)
        batch_slice = slice(
            *np.searchsorted(trigram_idx, [start, start + NGRAM_BATCH_SIZE])
        )
        flat_idx = (
            profile_idx[text_idx[batch_slice]] * len(vectors)
            + trigram_idx[batch_slice]
            - start
        )
        weights = np.bincount(
            flat_idx, log_counts[batch_slice], num_profiles * len(vectors)
        ).reshape(num_profiles, -1)
        totals += weights.astype(np.float32) @ vectors.astype(np.float32)
    return totals


def _count_trigrams(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the distinct trigrams and parallel arrays of trigram index, text index and count.

    The parallel arrays are sorted by trigram index, then text index. Each run of non-letter
    characters is collapsed to a single space.
    """
    code_points, offsets = to_code_points(texts)
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    code_points = np.where(is_letter, code_points, ord(" "))[keep_mask].astype(np.int64)
    text_idx = parent_indices(np.diff(offsets))[keep_mask]

    in_same_text = text_idx[:-2] == text_idx[2:]
    packed = (
        code_points[:-2] << 2 * CODE_POINT_BITS
        | code_points[1:-1] << CODE_POINT_BITS
        | code_points[2:]
    )[in_same_text]
    trigrams = pa.array(packed).dictionary_encode()
    flat_idx = (
        trigrams.indices.to_numpy().astype(np.int64) * len(texts)
        + text_idx[:-2][in_same_text]
    )
    flat_idx, counts = np.unique(flat_idx, return_counts=True)
    return trigrams.dictionary.to_numpy(), *np.divmod(flat_idx, len(texts)), counts


def _bind_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    vectors = np.ones((len(trigrams), dimensions), np.int8)
    for offset_from_end in range(NGRAM_LENGTH):
        code_points = (trigrams >> offset_from_end * CODE_POINT_BITS) % (
            1 << CODE_POINT_BITS
        )
        letters, letter_idx = np.unique(code_points, return_inverse=True)
        vectors *= np.roll(
            letter_vectors(letters, dimensions), offset_from_end, axis=1
        )[letter_idx]
    return vectors


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale integer-valued vectors to unit length, leaving zero vectors unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
