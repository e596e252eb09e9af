"""Class probabilities from landed classifier logits.

A row of logits is valid when it holds exactly three finite values and its
label array is a permutation of the model's three classes.  Probabilities
are the softmax of the logits, assigned to classes through the row's own
label order, so a classifier that emits classes in another order still maps
correctly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class names of the three-class tone model, and of the entailment model.
TONE_LABELS = ("negative", "neutral", "positive")
ENTAILMENT_LABELS = ("contradiction", "neutral", "entailment")


def valid_logits(labels: Column, logits: Column, classes: tuple[str, ...]) -> Column:
    """True when there are three finite logits and the labels permute ``classes``."""
    finite = F.forall(logits, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != F.lit(float("inf"))))
    wanted = F.array(*[F.lit(c) for c in sorted(classes)])
    return F.coalesce(
        (F.size(logits) == len(classes)) & finite
        & (F.size(labels) == len(classes))
        & (F.array_sort(labels) == wanted),
        F.lit(False),
    )


def softmax(logits: Column) -> Column:
    """Numerically stable softmax of an array of doubles."""
    top = F.array_max(logits)
    shifted = F.transform(logits, lambda x: F.exp(x - top))
    total = F.aggregate(shifted, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(shifted, lambda x: x / total)


def class_probability(labels: Column, probs: Column, name: str) -> Column:
    """Probability of class ``name``: the element at that label's position; null if absent."""
    pos = F.array_position(labels, F.lit(name)).cast("int")
    return F.when(pos > 0, F.element_at(probs, pos))


def polarity(positive: Column, negative: Column) -> Column:
    return positive - negative
