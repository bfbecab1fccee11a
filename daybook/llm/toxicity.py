"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation yields confirmed toxic documents but no reliable negatives, so no document is ever used
as a negative example. Spark selects and extracts the terms; numpy fits the weights.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    asin,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    explode,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    size,
    some,
    sqrt,
    struct,
    transform,
    when,
)

from daybook.frames import unique_column_name
from daybook.llm.batches import (
    from_lists,
    map_batches,
    lengths_to_parent_indices,
    ship_library,
    to_lists,
)
from daybook.llm.pu_learning import SparseRows, fit_non_negative_pu, sigmoid
from daybook.llm.sampling import hash_sample
from daybook.llm.text import let, coerce_to_text, expand_struct
from daybook.workspace import materialize_reduced

THRESHOLD = 0.5

_WORD = r"[\p{L}\p{M}\p{N}]+"
_MAX_TERM_LENGTH = 64
# Word prefixes of these lengths are also candidate terms, to cover inflected forms.
_STEM_LENGTHS = (4, 5, 6)
# A term that occurs once per this many words contributes half of its weight.
_HALF_WEIGHT_WORDS = 300
# Minimum z-score of a term's document frequency in positive versus unlabelled documents.
_MIN_Z_SCORE = 3.0
# L1 penalty per unit of weight, measured in misclassified positives.
_L1_PENALTY = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """Weighted words and stems (``idiot*``). A text with no matches scores ``sigmoid(bias)``."""

    cues: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 5_000,
    max_unlabelled: int = 20_000,
    max_terms: int = 500,
) -> ToxicityModel:
    """Fit a model with each ``doc_id`` in ``confirmed`` as positive and all ``docs`` as unlabelled.

    ``prior`` is the fraction of toxic documents in ``docs``. Training uses the full text of at most
    ``max_confirmed`` positive and ``max_unlabelled`` unlabelled documents, sampled by id hash, and
    at most ``max_terms`` terms. These limits also bound the data collected to the driver.

    Null ids are ignored and duplicate ids count once. If there are no positives or the prior is
    0 or 1, warn and return a constant model that scores every text at the prior.
    """
    sample = _draw_sample(docs, confirmed, max_confirmed, max_unlabelled)
    sizes = sample.agg(count_if("is_positive"), count_if("is_unlabelled"))
    n_positive, n_unlabelled = sizes.first()
    if not n_positive or not 0 < prior < 1:
        warnings.warn(
            f"Toxicity cannot be learned from {n_positive} cases at a prior of {prior}"
        )
        return ToxicityModel((), (), float(np.log((prior + 1e-9) / (1 - prior + 1e-9))))
    terms = _select_terms(sample, n_positive, n_unlabelled, max_terms)

    def extract_features(batch: pa.RecordBatch) -> list[dict]:
        features = _build_feature_matrix(batch["evidence"], terms)
        counts = np.bincount(features.rows, minlength=len(batch))
        lists = {
            name: to_lists(getattr(features, name), counts)
            for name in ("columns", "values")
        }
        return [
            {
                "positive": batch["is_positive"],
                "unlabelled": batch["is_unlabelled"],
                **lists,
            }
        ]

    examples = map_batches(
        _with_matched_terms(sample, terms, "evidence").drop("text"),
        extract_features,
        "positive boolean, unlabelled boolean, columns array<long>, values array<double>",
    ).toArrow()
    columns, counts = from_lists(examples["columns"].combine_chunks())
    values, _ = from_lists(examples["values"].combine_chunks())
    weights, bias = fit_non_negative_pu(
        SparseRows(
            lengths_to_parent_indices(counts),
            columns,
            values,
            (len(counts), len(terms)),
        ),
        examples["positive"].to_numpy(),
        examples["unlabelled"].to_numpy(),
        prior,
        penalty=_L1_PENALTY * prior / n_positive,
    )
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(
        tuple(terms[i] for i in nonzero), tuple(weights[nonzero].tolist()), bias
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 when the score is at least 0.5.

    The score depends only on ``text``, which is never truncated, so identical texts score the same.
    Null or empty text scores like any text with no matches. Existing output columns are replaced.
    """

    def score_batch(matches: pa.Array) -> pa.Array:
        margins = (
            _build_feature_matrix(matches, model.cues).times(np.array(model.weights))
            + model.bias
        )
        return pa.array(sigmoid(margins))

    ship_library(docs.sparkSession)
    matches_col = unique_column_name("evidence", docs)
    scores = struct(arrow_udf(score_batch, "double")(matches_col).alias("score"))
    scored = expand_struct(
        _with_matched_terms(docs, model.cues, matches_col), scores
    ).drop(matches_col)
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out documents predicted to be toxic, leaving the remaining rows unchanged."""
    scored = score_toxicity(docs.select(struct("*").alias("row"), "text"), model)
    return scored.filter("predicted = 0").select("row.*")


def _draw_sample(
    docs: DataFrame, confirmed: DataFrame, max_confirmed: int, max_unlabelled: int
) -> DataFrame:
    def sample_ids(ids: DataFrame, limit: int, role: str) -> DataFrame:
        return hash_sample(ids, "doc_id", limit).withColumn("role", lit(role))

    ids = docs.select("doc_id").dropna().distinct()
    positive_ids = ids.join(
        confirmed.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    roles = (
        sample_ids(positive_ids, max_confirmed, "positive")
        .union(sample_ids(ids, max_unlabelled, "unlabelled"))
        .groupBy("doc_id")
        .agg(
            *(
                some(col("role") == r).alias(f"is_{r}")
                for r in ("positive", "unlabelled")
            )
        )
    )
    # The broadcast has at most max_confirmed + max_unlabelled rows.
    sampled_docs = docs.select("doc_id", "text").join(broadcast(roles), "doc_id")
    examples = sampled_docs.groupBy(roles.columns).agg(F.max("text").alias("text"))
    return materialize_reduced(examples, "examples")


def _words() -> Column:
    return regexp_extract_all(lower(coerce_to_text()), lit(_WORD), 0)


def _with_stems(words: Column) -> Column:
    def stem(word: Column, length: int) -> Column:
        return when(F.length(word) >= length, concat(word.substr(1, length), lit("*")))

    def expand_word(word: Column) -> Column:
        return array(word, *(stem(word, length) for length in _STEM_LENGTHS))

    return array_compact(flatten(transform(words, expand_word)))


def _select_terms(
    sample: DataFrame, n_positive: int, n_unlabelled: int, limit: int
) -> tuple[str, ...]:
    """Select the terms most overrepresented in positives, using a two-proportion z-test."""
    terms = array_distinct(_with_stems(array_distinct(_words())))
    doc_terms = sample.withColumn("word", explode(terms))
    positive_arcsine, unlabelled_arcsine = (
        asin(sqrt(count_if(role) / total))
        for role, total in (
            ("is_positive", n_positive),
            ("is_unlabelled", n_unlabelled),
        )
    )
    z_score = (
        2
        * (positive_arcsine - unlabelled_arcsine)
        / (1 / n_positive + 1 / n_unlabelled) ** 0.5
    )
    scored = (
        doc_terms.filter(F.length("word") <= _MAX_TERM_LENGTH)
        .groupBy("word")
        .agg(z_score.alias("z"))
    )
    top_terms = (
        scored.filter(col("z") >= _MIN_Z_SCORE).orderBy(desc("z"), "word").take(limit)
    )
    return tuple(row.word for row in top_terms)


def _with_matched_terms(
    docs: DataFrame, terms: tuple[str, ...], output_col: str
) -> DataFrame:
    """Add each text's word count and matched terms, so that the text itself stays in the JVM."""
    prefix_length = min(_STEM_LENGTHS)
    prefixes = sorted({term[:prefix_length] for term in terms})

    def match_terms(words: Column) -> Column:
        candidates = F.filter(
            words, lambda word: word.substr(1, prefix_length).isin(prefixes)
        )
        matched_terms = F.filter(
            _with_stems(candidates), lambda term: term.isin(*terms)
        )
        return struct(size(words).alias("length"), matched_terms.alias("found"))

    return docs.withColumn(output_col, explode(array(let(_words(), match_terms))))


def _build_feature_matrix(
    matches: pa.StructArray, terms: tuple[str, ...]
) -> SparseRows:
    """Compute saturated, length-normalised term frequencies, so isolated matches weigh little."""
    matched = matches.field("found")
    term_indices = pc.index_in(
        matched.flatten(), pa.array(terms, matched.type.value_type)
    ).to_numpy()
    cells = (
        lengths_to_parent_indices(matched.value_lengths().to_numpy()) * len(terms)
        + term_indices
    )
    cells, counts = np.unique(cells, return_counts=True)
    rows, columns = np.divmod(cells, len(terms))
    half_saturation = matches.field("length").to_numpy()[rows] / _HALF_WEIGHT_WORDS
    return SparseRows(
        rows, columns, counts / (counts + half_saturation), (len(matches), len(terms))
    )
