"""A document quality classifier based on two-view co-training (Blum and Mitchell, COLT 1998).

The content view uses word features. The page view uses only source metadata and layout features.
Each view's most confident predictions become pseudo-labels for training the other view. Spark
extracts the features, selects those predictions and scores the corpus; the small models are
fitted on a bounded sample.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    broadcast,
    col,
    concat,
    floor,
    inline,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from tillhouse.llm.corpus import checkpoint, deduplicate_by_id, sanitized_text
from tillhouse.llm.expressions import indices, let
from tillhouse.llm.logistic import LinearModel, fit_logistic, probability
from tillhouse.llm.text_counts import COUNT_COLUMNS, count_words
from tillhouse.llm.words import TokenizedTexts, duplicate_masks, make_text_udf
from tillhouse.operators.groups import top_n_per_key

WORD_HASH_BUCKETS = 64
FEATURE_DIMS = {"content": len(COUNT_COLUMNS) + WORD_HASH_BUCKETS, "page": 256}
TEACHER_VIEWS = {"content": "page", "page": "content"}
CALIBRATION_STRIDE = 4
SAMPLING_HASH_RANGE = 1 << 40
TOP_K_BUCKETS = 1024


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    Up to ``max_labelled`` labelled documents are sampled by ID hash; a quarter of them are held
    out for calibration. In each of the ``exchanges`` rounds, a view may pseudo-label
    ``per_exchange`` more documents per class whose calibrated probability is at least
    ``confidence``.
    """

    metadata: Sequence[str] = ("lang", "source")
    max_labelled: int = 20_000
    exchanges: int = 3
    per_exchange: int = 250
    confidence: float = 0.9


@dataclass(frozen=True)
class QualityModel:
    """Calibrated log-odds models per view, their ``blend``, and each view's pseudo-label count."""

    views: Mapping[str, LinearModel]
    blend: LinearModel
    taught: Mapping[str, int]

    def score(self, features: DataFrame) -> DataFrame:
        """Return each document's per-view and blended probabilities of good quality."""
        log_odds = array(
            *(model.column(col(view)) for view, model in self.views.items())
        )
        score_names = enumerate(f"{view}_score" for view in self.views)
        view_scores = (
            probability(col("odds")[i]).alias(name) for i, name in score_names
        )
        score = probability(self.blend.column(col("odds")))
        scored_df = features.select("doc_id", log_odds.alias("odds"))
        return scored_df.select(
            "doc_id", score.alias("score"), (score >= 0.5).alias("kept"), *view_scores
        )


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Train on ``labels`` (a ``quality`` of 0 or 1 for a subset of IDs) and score all documents.

    Returns ``doc_id``, ``score``, ``kept``, ``content_score`` and ``page_score``. A document is
    kept if its score is at least 0.5. With no labels, every document scores 0.5.

    Null text is treated as empty, and null metadata as its own category. Long texts are not
    truncated. Null and conflicting labels are ignored, and confidence ties are broken by ID. Rows
    with a null ID are dropped and the rest are deduplicated by ID. Extra columns not listed in
    ``config.metadata`` are ignored; empty input produces an empty result.
    """
    features = extract_view_features(documents, config.metadata)
    return co_train(features, labels, config).score(features)


def extract_view_features(
    documents: DataFrame, metadata_cols: Sequence[str]
) -> DataFrame:
    """Return each document's ``doc_id`` with its ``content`` and ``page`` feature vectors."""
    content_udf = make_text_udf(
        _content_features, "n_words bigint, vector array<float>"
    )
    raw_features = deduplicate_by_id(documents).select(
        "doc_id",
        array(*(xxhash64(lit(name), name) for name in metadata_cols)).alias("origin"),
        length(sanitized_text()).alias("length"),
        (regexp_count(sanitized_text(), lit("\n")) + 1).alias("lines"),
        content_udf(sanitized_text()).alias("content"),
    )
    word_count = col("content.n_words") + 1
    layout = {
        "length": log2(col("length") + 1),
        "line": log2(word_count / col("lines")) * 2,
        "word": log2((col("length") + 1) / word_count) * 8,
    }
    layout_hashes = array(
        *(xxhash64(lit(name), floor(value)) for name, value in layout.items())
    )
    page_dim = lit(FEATURE_DIMS["page"])
    page_vector = let(
        transform(
            concat("origin", layout_hashes), lambda x: pmod(x, page_dim).cast("int")
        ),
        lambda buckets: transform(
            indices(page_dim), lambda i: array_contains(buckets, i).cast("byte")
        ),
    )
    vector_cols = col("content.vector").alias("content"), page_vector.alias("page")
    return checkpoint(raw_features.select("doc_id", *vector_cols))


def co_train(
    features: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> QualityModel:
    """Fit both views, refit on each other's pseudo-labels, and blend their calibrated log-odds."""
    labels = checkpoint(
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .filter(col("label").isin(0, 1))
    )
    sample = _sample_labelled(features, labels, config.max_labelled)
    holdout_mask = np.arange(len(sample)) % CALIBRATION_STRIDE == 0
    training = sample.filter(~holdout_mask)
    calibration = sample.filter(holdout_mask)
    y_calibration = calibration["label"].to_numpy()

    def fit_view(view: str, pseudo_labelled: pa.Table) -> LinearModel:
        x_train = np.vstack(
            [_feature_matrix(table, view) for table in (training, pseudo_labelled)]
        )
        y_train = np.concatenate(
            [table["label"].to_numpy() for table in (training, pseudo_labelled)]
        )
        base_model = fit_logistic(x_train, y_train)
        return base_model.followed_by(
            fit_logistic(
                base_model(_feature_matrix(calibration, view))[:, None], y_calibration
            )
        )

    pseudo_labels = dict.fromkeys(FEATURE_DIMS, sample.slice(0, 0))
    models = {view: fit_view(view, pseudo_labels[view]) for view in FEATURE_DIMS}
    unlabelled_df = checkpoint(features.join(labels, "doc_id", "left_anti"))
    for iteration in range(1, config.exchanges + 1):
        confident_rows = _select_most_confident(
            unlabelled_df, models, config.confidence, iteration * config.per_exchange
        )
        pseudo_labels = {
            view: confident_rows.filter(
                pc.equal(confident_rows["teacher"], TEACHER_VIEWS[view])
            )
            for view in FEATURE_DIMS
        }
        models = {view: fit_view(view, pseudo_labels[view]) for view in FEATURE_DIMS}

    log_odds = np.column_stack(
        [model(_feature_matrix(calibration, view)) for view, model in models.items()]
    )
    pseudo_label_counts = {view: len(table) for view, table in pseudo_labels.items()}
    return QualityModel(
        models, fit_logistic(log_odds, y_calibration), pseudo_label_counts
    )


def _content_features(texts: pa.Array) -> pa.Array:
    """Compute length-normalized counts, the distinct-word ratio and a hashed bag of words."""
    tokens = TokenizedTexts(texts)
    counts = count_words(texts, tokens)
    doc_lengths = np.maximum(counts.pop("n_words"), 1)[:, None]
    distinct_counts = tokens.total(duplicate_masks(tokens.hashes, tokens.rows)[0])
    flat_indices = tokens.rows * WORD_HASH_BUCKETS + (
        tokens.hashes % WORD_HASH_BUCKETS
    ).astype(np.int64)
    bag_of_words = np.bincount(
        flat_indices, minlength=len(texts) * WORD_HASH_BUCKETS
    ).reshape(-1, WORD_HASH_BUCKETS)
    style_features = np.log1p(
        np.column_stack([*counts.values(), distinct_counts]) / doc_lengths
    )
    vectors = np.hstack([style_features, np.sqrt(bag_of_words / doc_lengths)]).astype(
        np.float32
    )
    vector_array = pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * vectors.shape[1], vectors.ravel()
    )
    return pa.StructArray.from_arrays(
        [tokens.counts, vector_array], ["n_words", "vector"]
    )


def _sample_labelled(features: DataFrame, labels: DataFrame, max_rows: int) -> pa.Table:
    sample_hash = pmod(xxhash64("doc_id"), lit(SAMPLING_HASH_RANGE))
    labelled_count = labels.join(
        features.select("doc_id"), "doc_id", "left_semi"
    ).count()
    is_sampled = sample_hash < int(
        SAMPLING_HASH_RANGE * min(max_rows / max(labelled_count, 1), 1)
    )
    labelled_df = features.filter(is_sampled).join(labels, "doc_id")
    return labelled_df.orderBy(sample_hash, "doc_id").limit(max_rows).toArrow()


def _select_most_confident(
    unlabelled_df: DataFrame,
    models: Mapping[str, LinearModel],
    min_confidence: float,
    top_k: int,
) -> pa.Table:
    """Return the ``top_k`` most confident predictions per ``teacher`` view and ``label``."""
    predictions = (
        struct(lit(view).alias("teacher"), model.column(col(view)).alias("odds"))
        for view, model in models.items()
    )
    scored_df = unlabelled_df.select("doc_id", inline(array(*predictions)))
    confident_df = scored_df.filter(probability(F.abs("odds")) >= min_confidence)
    confident_df = confident_df.withColumn("label", (col("odds") > 0).cast("double"))
    # Take the top k in a fixed number of buckets first, so the final ranking's input stays bounded.
    top_df = confident_df.withColumn("heat", spark_partition_id() % TOP_K_BUCKETS)
    for keys in (["teacher", "label", "heat"], ["teacher", "label"]):
        top_df = top_n_per_key(top_df, keys, [F.abs("odds").desc(), "doc_id"], top_k)
    return unlabelled_df.join(broadcast(top_df), "doc_id").toArrow().sort_by("doc_id")


def _feature_matrix(table: pa.Table, view: str) -> np.ndarray:
    return (
        table[view]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, FEATURE_DIMS[view])
    )
