"""Sample a corpus to match target token distributions across several columns at once.

Tokens are summed per *cell*, a distinct combination of the column values. Iterative proportional
fitting then scales the cell sampling rates column by column until each marginal matches its target.
If the rates are small enough to broadcast, documents are not shuffled, regardless of source size.
Otherwise a shuffle join is used, and adaptive query execution splits the skewed cells.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.batches import get_parent_indices
from reviewlens.llm.raking import PowerScaledTarget, Target, fit_sampling_rates
from reviewlens.llm.rows import unwrap_rows, wrap_rows
from reviewlens.llm.texts import Texts, map_texts, make_struct_array, reduce_segments

_SAMPLING_RESOLUTION = 1 << 52
_KEYWORD_BYTES = 5
_KEYWORD_BITS = 32

BALANCED_TARGETS: Mapping[str, Target] = {
    "topic": PowerScaledTarget(0.5),
    "lang": PowerScaledTarget(0.5),
    "source": PowerScaledTarget(0.0),
}


def with_tokens_and_topic(documents: DataFrame, num_topics: int = 8) -> DataFrame:
    """Add `n_tokens` (the word count of `text`) and a synthetic `topic` for unlabeled corpora.

    The topic is a hash bucket of the text's most frequent long word, with ties broken by the higher
    hash. It groups texts with the same keyword but has no other meaning. The topic is null if the
    text is null or has no such word.
    """

    def compute_tokens_and_topic(texts: Texts) -> pa.StructArray:
        texts = texts.lower()
        letter_runs = texts.runs(texts.between("a", "z") | (texts.data >= 0x80))
        keywords = letter_runs.where(letter_runs.lengths >= _KEYWORD_BYTES)
        hashes = (texts.hashes(keywords) >> 64 - _KEYWORD_BITS).view(np.int64)
        keys, frequencies = np.unique(
            get_parent_indices(keywords.counts) << _KEYWORD_BITS | hashes,
            return_counts=True,
        )
        text_indices, hashes = np.divmod(keys, 1 << _KEYWORD_BITS)
        distinct_counts = np.bincount(text_indices, minlength=len(texts))
        most_frequent = reduce_segments(
            frequencies << _KEYWORD_BITS | hashes, distinct_counts, np.maximum
        )
        topic = pa.array(
            most_frequent % (1 << _KEYWORD_BITS) % num_topics, mask=distinct_counts == 0
        )
        return make_struct_array(n_tokens=texts.words().counts, topic=topic)

    wrapped = wrap_rows(
        documents,
        found=map_texts(
            compute_tokens_and_topic, "n_tokens bigint, topic bigint", "text"
        ),
    )
    return unwrap_rows(
        wrapped, n_tokens=F.col("found.n_tokens"), topic=F.col("found.topic")
    )


def mix_to_targets(
    documents: DataFrame,
    targets: Mapping[str, Target] = BALANCED_TARGETS,
    share: float = 0.4,
    seed: int = 0,
) -> DataFrame:
    """Add a sampling `probability` and a `selected` flag to each row.

    In expectation, selected rows hold `share` of the total `n_tokens`, distributed per column
    according to `targets`. Weights need not sum to 1, and omitted values are never selected.
    Sampling is without replacement: a value with too few tokens is selected in full, and the other
    values cover the shortfall. If targets conflict, the last column is matched most closely.

    Null is treated as a regular value, and a null token count as 0. Selection hashes `doc_id` and
    `text`, so it is independent of partitioning and duplicate rows get the same result. Columns may
    have any cardinality. Texts are never split, and empty texts are sampled at their cell's rate.
    Empty input returns no rows, and existing columns with the output names are replaced.
    """
    if not targets or not 0 < share <= 1:
        raise ValueError("a mixture needs a target, and a share above 0 and at most 1")
    wrapped = wrap_rows(
        documents,
        cell=F.struct(*targets),
        tokens=F.coalesce(F.col("n_tokens").cast("long"), F.lit(0)),
        draw=F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), _SAMPLING_RESOLUTION)
        / _SAMPLING_RESOLUTION,
    )
    cell_totals = wrapped.groupBy("cell").agg(F.sum("tokens").alias("tokens"))
    with_rates = wrapped.join(
        fit_sampling_rates(cell_totals, targets, share), "cell", "left"
    )
    probability = F.col("probability")
    return unwrap_rows(
        with_rates, probability=probability, selected=F.col("draw") < probability
    )
