"""Loss terms, computed from logits so that they stay finite for any finite logit."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelloom.functions.arrays import let
from labelloom.functions.scores import exp_sum, sigmoid

# Positive classes have weight 1 + POSITIVE_WEIGHT in the multi-label loss.
POSITIVE_WEIGHT = 20.0
# Weight of the predicted label count's squared error when it is added to the classification loss.
COUNT_LOSS_SHARE = 0.01


def softplus(x: Column) -> Column:
    """Compute ln(1 + e^x), the binary cross-entropy of a logit for a negative class."""
    return F.greatest(x.cast("double"), F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def _error_logit(logit: Column, is_positive: Column) -> Column:
    return F.when(is_positive, -logit).otherwise(logit)


def weighted_bce_term(
    logit: Column, is_positive: Column, positive_weight: float = POSITIVE_WEIGHT
) -> Column:
    """Compute the binary cross-entropy for one class, weighting positives by 1 + `positive_weight`."""
    return F.when(is_positive, 1.0 + positive_weight).otherwise(1.0) * softplus(
        _error_logit(logit, is_positive)
    )


def cross_entropy(logits: Column, target: Column) -> Column:
    """Compute the negative log-softmax of class `target`."""
    return let(
        F.array_max(logits).cast("double"),
        lambda shift: shift - logits[target] + F.log(exp_sum(logits, shift)),
    )


def softmax_focal_term(ce_loss: Column, gamma: Column) -> Column:
    """Scale a cross-entropy loss by (1 - p)^gamma to down-weight easy examples (Lin et al., 2017)."""
    return F.pow(-F.expm1(-ce_loss), gamma) * ce_loss


def sigmoid_focal_term(
    logit: Column, is_positive: Column, alpha: float = 0.25, gamma: float = 2.0
) -> Column:
    """Compute per-class focal loss (Lin et al., 2017), weighting positives by `alpha` and negatives by 1 - `alpha`."""
    error_logit = _error_logit(logit, is_positive)
    return (
        F.when(is_positive, alpha).otherwise(1 - alpha)
        * F.pow(sigmoid(error_logit), gamma)
        * softplus(error_logit)
    )
