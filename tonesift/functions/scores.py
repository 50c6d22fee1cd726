"""Convert logit pairs to probabilities, labels and JSON result records."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    exp,
    floor,
    from_json,
    get,
    greatest,
    lit,
    log1p,
    nanvl,
    size,
    struct,
    to_json,
    when,
)

# A comment gets class 1 when its class-1 probability is strictly above this.
DEFAULT_THRESHOLD = 0.3

# In rankings, scores that agree to this many decimals count as tied.
TIE_DECIMALS = 9

RESULT_SCHEMA = "prediction float, probabilities string"


def is_logit_pair(logits: Column) -> Column:
    """Check whether an array holds exactly two non-null values. The result is never null."""
    both_non_null = get(logits, 0).isNotNull() & get(logits, 1).isNotNull()
    return both_non_null & (size(logits) == 2)


def class_probability(logits: Column, class_index: int) -> Column:
    """Return the softmax probability of one class, or null for a malformed pair or an undefined softmax.

    The larger logit is subtracted first to avoid overflow.
    """
    pair = [get(logits, 0), get(logits, 1)]
    exp_logits = [exp(logit - greatest(*pair)) for logit in pair]
    probability = exp_logits[class_index] / (exp_logits[0] + exp_logits[1])
    return when(size(logits) == 2, nanvl(probability, lit(None)))


def threshold_label(p1: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Return 1 where ``p1`` is strictly above the threshold, otherwise 0. Nulls are preserved."""
    if not 0 <= threshold <= 1:
        raise ValueError(f"the threshold is a probability, not {threshold}")
    return (p1 > threshold).cast("int")


def sigmoid(margin: Column) -> Column:
    """Convert a logit difference to the class-1 probability."""
    return 1 / (1 + exp(-margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute the natural-log loss of ``sigmoid(margin)``. Numerically stable for probabilities near 0 or 1."""
    wrong_class_margin = when(label == 1, -margin).otherwise(margin)
    return greatest(wrong_class_margin, lit(0.0)) + log1p(
        exp(-F.abs(wrong_class_margin))
    )


def score_bin(p1: Column, n_bins: int) -> Column:
    """Return the index of the equal-width bin containing ``p1``. The last bin includes 1."""
    return when(p1 >= 1, n_bins - 1).otherwise(floor(p1 * n_bins)).cast("int")


def probabilities(p0: Column, p1: Column) -> Column:
    """Return ``[p0, p1]``, or an empty array for a failed record."""
    return when(p1.isNotNull(), array(p0, p1)).otherwise(array())


def encode_result(prediction: Column, p0: Column, p1: Column) -> Column:
    """Serialize a result as a JSON object that always has ``prediction`` and ``probabilities`` fields."""
    record = struct(
        prediction.alias("prediction"), probabilities(p0, p1).alias("probabilities")
    )
    return to_json(record, {"ignoreNullFields": "false"})


def parse_result(result: Column) -> Column:
    """Parse a result record into a ``RESULT_SCHEMA`` struct, leaving the probabilities as a JSON string."""
    return from_json(result, RESULT_SCHEMA)


def parse_probability(probabilities_json: Column, class_index: int) -> Column:
    """Extract one class's probability from a JSON array, or return null if the array is empty."""
    return get(from_json(probabilities_json, "array<double>"), class_index)
