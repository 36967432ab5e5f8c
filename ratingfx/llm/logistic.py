"""Small logistic models fitted in numpy, and the labelled sample they see."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingfx.llm.documents import sent


def id_remainder(parts: int, column: str = "doc_id"):
    """crc32 of the id's text modulo ``parts``: which fold a document is in."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, text, label) of about ``rows`` labelled documents drawn by
    hash, or of all if there are fewer. Rows without a label are left out."""
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))
    total = max(1, known.count())
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, rows / total)))
    return docs.select("doc_id", "text").join(sent(drawn), "doc_id")


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 50,
                 ) -> tuple[np.ndarray, float]:
    """Weights and intercept by Newton's method with an L2 penalty on the
    weights. Without examples of both classes the weights are 0 and the
    intercept gives their smoothed share."""
    share = (y.sum() + 0.5) / (len(y) + 1.0)
    beta = np.zeros(x.shape[1] + 1)
    beta[-1] = np.log(share / (1 - share))
    if len(y) == 0 or y.min() == y.max():
        return beta[:-1], float(beta[-1])
    z = np.hstack([x, np.ones((len(x), 1))])
    penalty = np.full(len(beta), ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = sigmoid(z @ beta)
        slope = z.T @ (p - y) + penalty * beta
        curve = (z * (p * (1 - p))[:, None]).T @ z + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        beta -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return beta[:-1], float(beta[-1])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
