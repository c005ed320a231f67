"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1 values. A trigram vector is the element-wise
product of its letter vectors, each rotated by its position (*binding*). A profile is a sum of
trigram vectors (*bundling*). Unrelated vectors are nearly orthogonal, so the cosine similarity
between a document profile and a language prototype measures their trigram overlap.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    collect_list,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
    zip_with,
)

from spendscape.errors import InputError
from spendscape.llm.arrays import (
    to_code_points,
    to_list_array,
    map_code_points,
    mix64,
    to_struct_array,
)
from spendscape.llm.frames import (
    block_udf,
    quoted_col,
    iter_row_blocks,
    sanitize_text,
    unique_column_name,
    expand_struct,
)

UNDETERMINED = "und"

# Limit the number of prototypes because they are collected to the driver and broadcast.
MAX_LANGUAGES = 2_000

# Maximum tile size (documents by trigrams) for the matrix multiplications within a task.
_TILE_ROWS, _TILE_TRIGRAMS = 192, 512
_CODE_POINT_BITS = 21
_SLICES_PER_LANGUAGE = 16


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Sorted language labels and a unit-length prototype vector for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_languages(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    dimensions: int = 2048,
) -> LanguageModel:
    """Fit one prototype per language from all labelled rows whose text contains a letter.

    Each trigram is weighted by the square root of its document frequency within the language, so
    long or heavily duplicated texts do not dominate a prototype. If no rows qualify, the model
    has no languages. ``dimensions`` must be a multiple of 64 and at least 192.
    """
    if dimensions < 192 or dimensions % 64:
        raise InputError("dimensions must be a multiple of 64, and at least 192")
    labelled_docs = docs.select(
        sanitize_text(text_col).alias("text"),
        quoted_col(lang_col).cast("string").alias("lang"),
    ).filter("lang IS NOT NULL")

    def build_partial_profile(doc_freqs: pa.Table) -> pa.Table:
        weights = _sqrt_scale_counts(doc_freqs["holders"].to_numpy())
        rows = np.zeros(len(doc_freqs), np.int64)
        trigram_indices = np.arange(len(doc_freqs))
        profile = _sum_trigram_vectors(
            doc_freqs["trigram"].to_numpy(),
            trigram_indices,
            rows,
            weights,
            1,
            dimensions,
        )[0]
        return pa.table(
            {
                "lang": doc_freqs["lang"][:1],
                "profile": to_list_array([0, dimensions], profile),
            }
        )

    partial_profiles = (
        labelled_docs.mapInArrow(
            _count_document_frequencies, "lang string, trigram bigint, holders bigint"
        )
        .groupBy("lang", "trigram")
        .agg(F.sum("holders").alias("holders"))
        .groupBy("lang", pmod(xxhash64("trigram"), lit(_SLICES_PER_LANGUAGE)))
        .applyInArrow(build_partial_profile, "lang string, profile array<double>")
    )
    profile_sum = aggregate(
        collect_list("profile"),
        array_repeat(lit(0.0), dimensions),
        lambda acc, x: zip_with(acc, x, lambda a, b: a + b),
    )
    lang_rows = (
        partial_profiles.groupBy("lang")
        .agg(profile_sum)
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_rows) > MAX_LANGUAGES:
        raise InputError(f"{lang_col} has more than {MAX_LANGUAGES} different values")
    profiles = np.array([profile for _, profile in lang_rows]).reshape(
        len(lang_rows), dimensions
    )
    return LanguageModel(
        tuple(lang for lang, _ in lang_rows), _normalize_rows(profiles)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` (cosine similarity, 0 to 1) columns.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties go to the language that sorts first. Each row is scored independently
    on its full text, regardless of length, duplicates or other columns. Empty input returns an
    empty DataFrame.
    """
    return expand_struct(docs, _predict_language(docs.sparkSession, model, text_col))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Iterable[str] | None = None,
    min_score: float = 0.08,
    min_chars: int = 40,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` (default: all model languages).

    ``min_score`` rejects text that matches no prototype; the default is nearly four times the
    noise level at 2,048 dimensions. Texts shorter than ``min_chars`` are exempt because they have
    too few trigrams to score well in any language. Texts with no letters are always dropped. If
    the model has no languages, all other rows are kept. Rows are returned unchanged.
    """
    if not model.languages:
        return docs.filter(sanitize_text(text_col).rlike(r"\p{L}"))
    prediction_col = unique_column_name(docs, "language")
    scored_docs = docs.withColumn(
        prediction_col, _predict_language(docs.sparkSession, model, text_col)
    )
    is_target_language = col(prediction_col)["lang_pred"].isin(
        *(model.languages if languages is None else languages)
    )
    passes_score_check = (col(prediction_col)["score"] >= min_score) | (
        length(quoted_col(text_col)) < min_chars
    )
    return scored_docs.filter(is_target_language & passes_score_check).drop(
        prediction_col
    )


def trigram_bits(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode packed trigrams as bit vectors (0 for +1, 1 for -1), so XOR acts as multiplication."""
    lanes = np.arange(dimensions // 64)
    packed_vectors = np.zeros((len(trigrams), len(lanes)), "<u8")
    for position in range(3):
        code_points = (
            trigrams >> position * _CODE_POINT_BITS & (1 << _CODE_POINT_BITS) - 1
        )
        packed_vectors ^= np.roll(
            mix64(code_points[:, None] << 32 | lanes), position, axis=1
        )
    return np.unpackbits(packed_vectors.view(np.uint8), axis=1)


def _predict_language(
    spark: SparkSession, model: LanguageModel, text_col: str
) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    languages = pa.array(model.languages)
    broadcast_prototypes = spark.sparkContext.broadcast(model.prototypes)

    def predict_block(prototypes: np.ndarray, texts: pa.Array) -> pa.Array:
        trigrams, trigram_indices, rows, counts = _count_trigrams(texts)
        profiles = _sum_trigram_vectors(
            trigrams,
            trigram_indices,
            rows,
            _sqrt_scale_counts(counts),
            len(texts),
            prototypes.shape[1],
        )
        similarities = np.round(_normalize_rows(profiles) @ prototypes.T, 9)
        best_indices = pa.array(similarities.argmax(axis=1), mask=~profiles.any(axis=1))
        scores = similarities.max(axis=1).clip(0, 1)
        return to_struct_array(
            lang_pred=languages.take(best_indices).fill_null(UNDETERMINED), score=scores
        )

    schema = "lang_pred string, score double"
    predict_udf = block_udf(
        predict_block, schema, lambda: broadcast_prototypes.value, block_rows=_TILE_ROWS
    )
    return predict_udf(sanitize_text(text_col))


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency (``holders``) of each language and trigram pair, per batch."""
    column_names = ["lang", "trigram", "holders"]
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        partial_counts = []
        n_languages = len(languages.dictionary)
        for row_slice in iter_row_blocks(batch["text"], rows=_TILE_ROWS):
            trigrams, trigram_indices, rows, _ = _count_trigrams(
                batch["text"][row_slice]
            )
            pair_keys = (
                trigram_indices * n_languages
                + languages.indices[row_slice].to_numpy()[rows]
            )
            pair_keys, doc_freqs = np.unique(pair_keys, return_counts=True)
            lang_labels = languages.dictionary.take(pair_keys % n_languages)
            partial_counts.append(
                pa.table(
                    [lang_labels, trigrams[pair_keys // n_languages], doc_freqs],
                    column_names,
                )
            )
        grouped = pa.concat_tables(partial_counts).group_by(
            column_names[:2], use_threads=False
        )
        yield from grouped.aggregate([("holders", "sum")]).rename_columns(
            column_names
        ).to_batches()


def _count_trigrams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Count the character trigrams in each text.

    Returns the distinct trigrams, followed by parallel arrays of trigram indices, row indices and
    counts, sorted by trigram index. Letters are lowercased, and each run of other characters is
    collapsed to one space.
    """
    alphabet = {" ": 0}

    def encode_char(character: str) -> int:
        letter = character.lower()[0] if character.isalpha() else " "
        return alphabet.setdefault(letter, len(alphabet))

    code_points, offsets = to_code_points(texts)
    char_ids = map_code_points(code_points, encode_char, np.uint32)
    keep_mask = (char_ids | np.roll(char_ids, 1)) != 0
    keep_mask[offsets[:-1]] = True
    # A per-block alphabet usually lets each (trigram, row) key fit in 32 bits, which sorts fastest.
    n_symbols, n_rows = len(alphabet), len(texts)
    key_dtype = np.promote_types(np.min_scalar_type(n_symbols**3 * n_rows), np.uint32)
    rows = np.repeat(np.arange(n_rows, dtype=key_dtype), np.diff(offsets))[keep_mask]
    char_ids = char_ids[keep_mask].astype(key_dtype, copy=False)
    keys = (
        (char_ids[:-2] * n_symbols + char_ids[1:-1]) * n_symbols + char_ids[2:]
    ) * n_rows + rows[2:]
    keys, counts = np.unique(keys[rows[:-2] == rows[2:]], return_counts=True)

    trigram_codes = keys // n_rows
    is_new = np.ones(len(keys), bool)
    is_new[1:] = trigram_codes[1:] != trigram_codes[:-1]
    trigram_char_ids = np.unravel_index(
        trigram_codes[is_new].astype(np.int64), (n_symbols, n_symbols, n_symbols)
    )
    first, second, third = np.array([ord(letter) for letter in alphabet])[
        np.stack(trigram_char_ids)
    ]
    trigrams = (first << _CODE_POINT_BITS | second) << _CODE_POINT_BITS | third
    return trigrams, np.cumsum(is_new) - 1, (keys % n_rows).astype(np.int64), counts


def _sum_trigram_vectors(
    trigrams: np.ndarray,
    trigram_indices: np.ndarray,
    rows: np.ndarray,
    weights: np.ndarray,
    n_rows: int,
    dimensions: int,
) -> np.ndarray:
    """Compute each row's weighted sum of trigram vectors, generating each vector only once."""
    negative_sums = np.zeros((n_rows, dimensions))
    for start in range(0, len(trigrams), _TILE_TRIGRAMS):
        bits = trigram_bits(trigrams[start : start + _TILE_TRIGRAMS], dimensions)
        tile_slice = slice(
            *np.searchsorted(trigram_indices, [start, start + _TILE_TRIGRAMS])
        )
        tile = np.zeros((n_rows, len(bits)), np.float32)
        tile[rows[tile_slice], trigram_indices[tile_slice] - start] = weights[
            tile_slice
        ]
        negative_sums += tile @ bits.astype(np.float32)
    return np.bincount(rows, weights, n_rows)[:, None] - 2 * negative_sums


def _sqrt_scale_counts(counts: np.ndarray) -> np.ndarray:
    """Return scaled square roots, rounded to whole numbers so their sums are order-independent."""
    return np.rint(4 * np.sqrt(counts))


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
