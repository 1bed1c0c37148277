"""Two-stage language identification: predict the language family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) on hashed byte n-grams of the full text. Each
second-stage SVM is trained on just two related languages, so all its weights go to distinguishing that pair.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tickstrata.llm.svm import fit_svm, predict_one_vs_one
from tickstrata.llm.workers import Batches, map_batches, release_memory
from tickstrata.operators.keyed import top_n_per_key
from tickstrata.session import create_small_dataframe

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Unlisted labels belong to the family "other".
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "indo-iranian": ("bn", "fa", "hi", "mr", "ur"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

# These two constants cap the model size at 128 MB. Four languages in two families take 48 KB.
MAX_LANGUAGES = 128
_FEATURE_BITS = 12
# Augment each sampled text with an excerpt of one of these lengths, so that the model also recognises short texts.
_EXCERPT_CHARS = (16, 32, 64, 128)
# Maps a margin of 1, the SVM's target margin, to a confidence of 0.95.
_SIGMOID_SLOPE = 3.0
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Class labels and SVM weights, keyed by None for the family stage and by family name for the language stage."""

    classes: dict[str | None, list[str]]
    machines: dict[str | None, np.ndarray]


def fit_language_model(
    labelled_docs: DataFrame, sample_size: int = 4000
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``sample_size`` distinct texts, split equally across languages.

    Sampling is by text hash, so it is deterministic. Each SVM is fitted in its own task. Rows with a null or ``und``
    label, or with no letters, are ignored; if none remain, the model has no languages. Raises ValueError if the
    number of labels exceeds MAX_LANGUAGES or ``sample_size``.
    """
    docs = labelled_docs.select("text", "lang").filter(
        (col("lang") != UNDETERMINED) & _has_letter(col("text"))
    )
    max_languages = min(MAX_LANGUAGES, sample_size)
    docs = docs.withColumn(
        "draw", shiftrightunsigned(xxhash64("text"), 1) / float(1 << 63)
    )
    lang_counts = dict(
        docs.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(lang_counts) > max_languages:
        raise ValueError(f"the rows have more than {max_languages} languages")
    classes: dict[str | None, list[str]] = {
        None: sorted({_get_family(lang) for lang in lang_counts})
    }
    for lang in lang_counts:
        classes.setdefault(_get_family(lang), []).append(lang)
    class_pairs = [
        (family, pair)
        for family, labels in classes.items()
        for pair in combinations(labels, 2)
    ]
    weights = np.zeros((len(class_pairs), 1 << _FEATURE_BITS), np.float32)
    if class_pairs:
        assignments = [
            (lang, svm_index, sign)
            for svm_index, (family, pair) in enumerate(class_pairs)
            for label, sign in zip(pair, (1, -1), strict=True)
            for lang in ([label] if family else classes[label])
        ]
        examples = map_batches(
            _sample_per_language(docs, lang_counts, sample_size),
            _build_training_examples,
            "lang string, row binary",
        )
        assignments_df = create_small_dataframe(
            docs.sparkSession, assignments, "lang string, machine int, sign int"
        )
        examples_by_svm = examples.join(broadcast(assignments_df), "lang").groupBy(
            "machine"
        )
        for svm_index, weight_bytes in examples_by_svm.applyInArrow(
            _fit_svm, "machine int, weights binary"
        ).collect():
            weights[svm_index] = np.frombuffer(weight_bytes, np.float32)
    weights_by_family = {
        family: weights[[key == family for key, _ in class_pairs]] for family in classes
    }
    return LanguageModel(classes, weights_by_family)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on each row's full ``text``.

    The score is the product of the family and language confidences, each 0.5 at a margin of zero. Texts that are null
    or have no letters get ``und`` with score 0, as do all texts if the model has no languages. Ties go to the label
    that sorts first. All rows and columns are preserved, except that existing ``lang_pred`` and ``score`` columns
    are replaced. Duplicate rows get identical results, and empty input gives empty output.
    """
    predictions = docs.drop("lang_pred", "score").select(
        struct("*").alias("row"), _prediction_column(docs, model)
    )
    return predictions.select("row.*", "prediction.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return, unchanged, the rows whose text is in one of ``languages`` (by default, all the model's languages).

    The default ``min_score`` drops texts on which either stage is inconclusive. Texts that merely include a passage
    in another language are kept.
    """
    model_languages = [
        lang for family in model.classes[None] for lang in model.classes[family]
    ]
    target_languages = model_languages if languages is None else list(languages)
    predictions = docs.select(struct("*").alias("row"), _prediction_column(docs, model))
    is_match = col("prediction.lang_pred").isin(target_languages) & (
        col("prediction.score") >= min_score
    )
    return predictions.filter(is_match).select("row.*")


def ngram_features(text: str) -> np.ndarray:
    """Return the square roots of the relative frequencies of hashed byte 1- to 4-grams, which form a unit vector."""
    data = (
        b" "
        + b" ".join(text.lower().encode().translate(_LETTER_TRANSLATION_TABLE).split())
        + b"    "
    )
    windows = np.ndarray(len(data) - 4, "<u4", data, strides=1).copy()
    counts = 0
    for unused_bits in (24, 16, 8, 0):
        hashes = (windows & (0xFFFFFFFF >> unused_bits)) * 0x9E3779B1 >> (
            32 - _FEATURE_BITS
        )
        counts = counts + np.bincount(hashes, minlength=1 << _FEATURE_BITS)
    return np.sqrt(counts.astype(np.float32) / (4 * len(windows)))


def _get_family(lang: str) -> str:
    return next(
        (family for family, members in FAMILIES.items() if lang in members), "other"
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_per_language(
    docs: DataFrame, lang_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample an equal quota of distinct texts per language, taking those with the lowest ``draw``.

    A pre-filter limits the scan output to about twice the quota.
    """
    quota = sample_size // len(lang_counts)
    thresholds = [(2 * quota + 20) / max(count, 1) for count in lang_counts.values()]
    threshold = map_from_arrays(lit(list(lang_counts)), lit(thresholds))[col("lang")]
    return top_n_per_key(
        docs.filter(col("draw") <= threshold).distinct(), ["lang"], ["draw"], quota
    )


def _build_training_examples(batches: Batches) -> Batches:
    for batch in batches:
        langs, features = [], []
        for lang, text in zip(
            batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True
        ):
            excerpt = text[len(text) // 2 :][
                : _EXCERPT_CHARS[len(text) % len(_EXCERPT_CHARS)]
            ]
            for example in (
                (text, excerpt) if any(map(str.isalpha, excerpt)) else (text,)
            ):
                langs.append(lang)
                features.append(ngram_features(example).astype(np.float16).tobytes())
        yield pa.record_batch(
            {
                "lang": pa.array(langs, pa.string()),
                "row": pa.array(features, pa.binary()),
            }
        )


def _fit_svm(examples: pa.Table) -> pa.Table:
    """Fit one SVM on zero-copy views of the feature vectors, sorted so that the result is independent of row order."""
    order = pc.sort_indices(
        examples, [("row", "ascending"), ("sign", "ascending")]
    ).to_numpy()
    features = [
        np.frombuffer(examples["row"][index].as_buffer(), np.float16) for index in order
    ]
    weights = fit_svm(features, examples["sign"].to_numpy()[order])
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}
    )


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.classes, model.machines)
    )

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        release_memory()
        predictions = map(partial(_predict, broadcast_model), texts)
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    return predict(when(_has_letter(col("text")), col("text"))).alias("prediction")


def _predict(model: Broadcast, text: pa.Scalar) -> tuple[str, float]:
    classes, weights_by_family = model.value
    if not text.is_valid or not classes[None]:
        return UNDETERMINED, 0.0
    features = ngram_features(text.as_py())
    family, family_margin = predict_one_vs_one(
        classes[None], weights_by_family[None], features
    )
    lang, margin = predict_one_vs_one(
        classes[family], weights_by_family[family], features
    )
    return lang, _confidence(family_margin) * _confidence(margin)


def _confidence(margin: float) -> float:
    return (1 + math.tanh(_SIGMOID_SLOPE * margin / 2)) / 2
