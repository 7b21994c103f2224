"""Language identification: logistic regression on TF-IDF character n-grams, with calibrated probabilities.

Document frequencies are computed over all labelled documents. The weights are fitted on a bounded sample of them
(see `SampleLimits`). Prediction uses the full text of each document, in a single scan without a shuffle.
"""

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from milepost.errors import QualityError
from milepost.functions import ColumnOrName
from milepost.llm.columns import let
from milepost.llm.kernels import apply_text_kernel, count_keys
from milepost.llm.logistic import (
    FtrlTrainer,
    SparseMatrix,
    SparseWeights,
    fit_temperature,
    softmax,
)
from milepost.operators.frames import alias_columns
from milepost.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_NGRAM_LENGTH = 4

# An n-gram's feature index and its row index within the block are packed into 32 bits, enough for any block.
_FEATURE_BITS = 18
_N_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER = r"\p{L}"
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

# Augment each sampled text with excerpts of these word counts, so the model also generalizes to short texts.
_EXCERPT_WORDS = (1, 1, 2, 2, 3, 4, 6, 8, 16, 32)
_CALIBRATION_STRIDE = 5
_BATCH_ROWS = 32

_Example = tuple[str, int]


@dataclass(frozen=True)
class SampleLimits:
    """Per-language sample limits: at most `texts` distinct full texts, stopping once they total `chars` characters.

    Texts are sampled by hash, so neither duplicates nor row order affect the sample.
    """

    texts: int = 2048
    chars: int = 2_000_000


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. Its size is bounded by the hash space and the number of languages."""

    languages: Sequence[str]
    idf: np.ndarray
    weights: SparseWeights
    temperature: float

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language and its probability for each text in a block."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = (
                pc.match_substring_regex(texts, _LETTER)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            probs = softmax(
                self.weights.logits(_compute_tf_idf(texts, self.idf))[has_letter]
                / self.temperature
            )
            predictions[has_letter], scores[has_letter] = np.array(
                self.languages, object
            )[probs.argmax(axis=1)], probs.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], fields=list(_PREDICTION_TYPE)
        )


def train_language_model(
    documents: DataFrame,
    limits: SampleLimits = SampleLimits(),
    trainer: FtrlTrainer = FtrlTrainer(),
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, holding out a fifth of the sample for calibration.

    Other columns are ignored, as are rows with a null language or no letters. A model trained on no languages always
    predicts ``und``. More than `MAX_LANGUAGES` distinct labels suggests the wrong column and raises `QualityError`.
    """
    labelled = documents.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    )
    languages, sample = _draw_sample(labelled, limits)
    idf = _compute_idf(labelled)
    calibration_set = sample[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]
    train_set = [
        example for idx, example in enumerate(sample, 1) if idx % _CALIBRATION_STRIDE
    ]
    # If a language's only text was held out, move it to the training set so the language is still learned.
    train_labels = {label for _, label in train_set}
    train_set += [
        example for example in calibration_set if example[1] not in train_labels
    ]
    calibration_set = [
        example for example in calibration_set if example[1] in train_labels
    ]

    weights = trainer.fit(
        list(_iter_training_batches(train_set, idf)), _N_FEATURES, len(languages)
    )
    scored_batches = [
        (weights.logits(features), labels)
        for features, labels in _iter_training_batches(calibration_set, idf)
    ]
    temperature = (
        fit_temperature(*map(np.concatenate, zip(*scored_batches)))
        if scored_batches
        else 1.0
    )
    return LanguageModel(languages, idf, weights, temperature)


def predict_language(text: ColumnOrName, model: LanguageModel) -> Column:
    """Return a struct of ``lang_pred`` and its calibrated ``score``. Ties go to the first language in code-point order.

    Texts are never truncated. A text that is null or has no letters is labelled ``und``, with score 0.
    """
    return apply_text_kernel(model.predict, text, _PREDICTION_TYPE)


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` from `predict_language`, replacing any existing columns with those names.

    Duplicate rows are preserved. Only ``text`` is read, so other columns may be null. Empty input produces no rows.
    """
    return documents.drop(*_PREDICTION_TYPE.names).select(
        "*", inline(array(predict_language("text", model)))
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return, unchanged, the rows predicted as one of `languages` (default: any) with at least `min_score`."""
    allowed_languages = list(model.languages if languages is None else languages)

    def passes_filter(prediction: Column) -> Column:
        return prediction["lang_pred"].isin(allowed_languages) & (
            prediction["score"] >= min_score
        )

    return documents.filter(let(predict_language("text", model), passes_filter))


def _draw_sample(
    labelled: DataFrame, limits: SampleLimits
) -> tuple[list[str], list[_Example]]:
    """Return the languages and (text, language index) pairs, sampling the minimum-hash text from each hash bucket."""
    hashed = labelled.withColumn("draw", xxhash64("text"))
    buckets = hashed.groupBy("lang", pmod("draw", lit(limits.texts)))
    candidates = buckets.agg(
        *alias_columns(draw=F.min("draw"), chars=min_by(F.length("text"), "draw"))
    )
    chars_before = F.sum("chars").over(
        Window.partitionBy("lang").orderBy("draw")
    ) - col("chars")
    with scratch_scope(labelled.sparkSession):
        sample_keys = candidates.select(
            "lang", "draw", chars_before.alias("before")
        ).filter(col("before") < limits.chars)
        sample_keys = materialize(sample_keys)
        languages = sorted(
            row.lang
            for row in sample_keys.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise QualityError(
                f"The column lang has more than {MAX_LANGUAGES} different values"
            )
        sample = hashed.join(
            broadcast(sample_keys), ["lang", "draw"], "left_semi"
        ).distinct()
        return languages, [
            (text, languages.index(lang)) for lang, _, text in sorted(sample.collect())
        ]


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    def extract_feature_keys(texts: pa.Array) -> np.ndarray:
        """Return each text's distinct features, plus a sentinel key outside the hash space to count documents."""
        return np.concatenate(
            [_count_ngrams(texts).features, np.full(len(texts), _N_FEATURES)],
            dtype=np.int32,
        )

    key_counts = count_keys(labelled, extract_feature_keys).toArrow()
    doc_freqs = np.zeros(_N_FEATURES + 1)
    doc_freqs[key_counts["key"].to_numpy()] = key_counts["n"].to_numpy()
    return (np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1])) + 1).astype(np.float32)


def _iter_training_batches(
    sample: Sequence[_Example], idf: np.ndarray
) -> Iterator[tuple[SparseMatrix, np.ndarray]]:
    """Yield shuffled batches of TF-IDF vectors and labels for the texts and their random excerpts."""
    rng, examples = random.Random(0), list(sample)
    for text, label in sample:
        words = text.split()
        for length in _EXCERPT_WORDS:
            start = rng.randint(0, max(len(words) - length, 0))
            examples.append((" ".join(words[start : start + length]), label))
    rng.shuffle(examples)
    for start in range(0, len(examples), _BATCH_ROWS):
        texts, labels = zip(*examples[start : start + _BATCH_ROWS])
        yield _compute_tf_idf(pa.array(texts), idf), np.array(labels)


def _compute_tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseMatrix:
    """Compute L2-normalized TF-IDF vectors with sublinear (logarithmic) term frequency."""
    counts = _count_ngrams(texts)
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf[counts.features]
    norms = np.sqrt(np.bincount(counts.rows, values**2, len(texts)))
    return SparseMatrix(
        len(texts), counts.rows, counts.features, values / norms[counts.rows]
    )


def _count_ngrams(texts: pa.Array) -> SparseMatrix:
    """Count hashed character n-grams after lower-casing and collapsing each run of ASCII non-letters to one space."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).fill_null("").to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    row_keys = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << _FEATURE_BITS,
        [len(text) for text in padded],
    )
    is_space = (code_points < ord("a")) | (
        (code_points > ord("z")) & (code_points < 128)
    )
    keep_mask = np.concatenate(
        [[True], ~(is_space[1:] & is_space[:-1] & (row_keys[1:] == row_keys[:-1]))]
    )
    code_points = np.where(is_space, np.uint32(ord(" ")), code_points)[keep_mask]
    row_keys = row_keys[keep_mask]

    hashes = np.zeros(len(code_points) + 1, np.uint32)
    keys = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ hashes >> 15)[:-1] + code_points[offset:]
        ) * _HASH_MULTIPLIER
        within_text = row_keys[offset:] == row_keys[: len(hashes)]
        keys.append((row_keys[offset:] | hashes >> (32 - _FEATURE_BITS))[within_text])
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    unique_keys = unique_keys.astype(np.int64)
    return SparseMatrix(
        len(padded),
        unique_keys >> _FEATURE_BITS,
        unique_keys & (_N_FEATURES - 1),
        counts,
    )
