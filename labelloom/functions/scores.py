"""Conversion of model logits to scores, ranks and predicted classes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelloom.functions.arrays import let


def sigmoid(logit: Column) -> Column:
    """Compute the sigmoid of a single logit."""
    return 1 / (1 + F.exp(-logit))


def exp_sum(logits: Column, shift: Column) -> Column:
    """Sum e^(logit - `shift`) over `logits`."""
    return F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - shift))


def softmax(logits: Column) -> Column:
    """Compute the softmax of an array, subtracting its maximum so that no finite logit overflows."""

    def normalise(shift: Column) -> Column:
        return let(
            exp_sum(logits, shift),
            lambda total: F.transform(logits, lambda x: F.exp(x - shift) / total),
        )

    return let(F.array_max(logits).cast("double"), normalise)


def apply_activation(logits: Column, activation: Column) -> Column:
    """Convert logits to scores using `activation`, either 'softmax' or 'sigmoid'."""
    return (
        F.when(activation == "softmax", softmax(logits))
        .when(activation == "sigmoid", F.transform(logits, sigmoid))
        .otherwise(F.raise_error(F.concat(F.lit("unknown activation: "), activation)))
    )


def class_indexes(codes: Column, classes: Column) -> Column:
    """Map `codes` to their indexes in `classes`, dropping unknown codes and preserving order and duplicates."""
    indexes = F.transform(
        codes, lambda code: F.array_position(classes, code).cast("int") - 1
    )
    return F.filter(indexes, lambda index: index >= 0)


def indexes_above(scores: Column, threshold: Column | float) -> Column:
    """Return the indexes of scores strictly greater than `threshold`, in ascending order."""
    return F.array_remove(
        F.transform(
            scores, lambda score, index: F.when(score > threshold, index).otherwise(-1)
        ),
        -1,
    )


def top_k_indexes(logits: Column, count: int) -> Column:
    """Return the indexes of the top `count` logits, highest first, breaking ties by lowest class index."""
    cutoff = F.array_min(F.slice(F.sort_array(logits, asc=False), 1, count))
    indexes = F.transform(logits, lambda _, index: index)
    candidates = let(
        cutoff,
        lambda min_logit: F.filter(indexes, lambda index: logits[index] >= min_logit),
    )
    ranked = F.sort_array(
        F.transform(
            candidates, lambda index: F.struct(-logits[index], index.alias("index"))
        )
    )
    return F.slice(ranked["index"], 1, count)


def rank_of(logits: Column, target: Column) -> Column:
    """Return the zero-based rank of class `target`, breaking ties by lowest class index."""
    return let(
        F.struct(logits[target].alias("logit"), target.alias("index")),
        lambda ref: F.size(
            F.filter(
                logits,
                lambda x, index: (x > ref["logit"])
                | ((x == ref["logit"]) & (index < ref["index"])),
            )
        ),
    )


def fbeta(
    true_positives: Column, n_actual: Column, n_predicted: Column, beta: float = 2.0
) -> Column:
    """Compute per-image F-beta from true positive, actual and predicted counts; 0 if there are no true positives."""
    weight = float(beta) ** 2
    return F.when(
        true_positives > 0,
        (1 + weight) * true_positives / (weight * n_actual + n_predicted),
    ).otherwise(0.0)


def fbeta_of_sets(actual: Column, predicted: Column, beta: float = 2.0) -> Column:
    """Compute per-image F-beta from actual and predicted class codes, ignoring order and duplicates."""
    true_positives = F.size(F.array_intersect(actual, predicted))
    return fbeta(
        true_positives,
        F.size(F.array_distinct(actual)),
        F.size(F.array_distinct(predicted)),
        beta,
    )
