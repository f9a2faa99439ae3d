"""Hashed counts of character n-grams, as features for a text classifier."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.ml import Transformer
from pyspark.ml.linalg import SparseVector, Vectors, VectorUDT
from pyspark.ml.param.shared import HasInputCol, HasNumFeatures, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors run the UDF below without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def murmur3(texts: np.ndarray) -> np.ndarray:
    """The hash that HashingTF takes of a term, for byte strings of at most 16 bytes."""
    turn = lambda x, by: (x << by) | (x >> (32 - by))
    size = np.char.str_len(texts).astype(np.uint32)
    found = np.full(len(texts), 42, np.uint32)
    for i, block in enumerate(texts.astype("S16").view("<u4").reshape(-1, 4).T):
        found = found ^ turn(block * 0xCC9E2D51, 15) * 0x1B873593
        found = np.where(size >= 4 * i + 4, turn(found, 13) * 5 + 0xE6546B64, found)
    found = found ^ size
    found = (found ^ (found >> 16)) * 0x85EBCA6B
    found = (found ^ (found >> 13)) * 0xC2B2AE35
    return (found ^ (found >> 16)).view(np.int32)


def gram_counts(text: str | None, features: int) -> SparseVector:
    """Counts of the 1-, 2- and 3-grams of a text, each different gram hashed once.

    The terms are the characters with spaces between them.  A character
    beyond the first 65,536 counts as two question marks.
    """
    chars = np.frombuffer((text or "").encode("utf-16-le"), "<u2").astype(np.int64)
    chars[(chars >= 0xD800) & (chars < 0xE000)] = ord("?")
    two = chars[:-1] | chars[1:] << 16
    grams, times = np.unique(np.concatenate([chars, two, two[:-1] | chars[2:] << 32]), return_counts=True)
    if not len(grams):
        return Vectors.sparse(features, [], [])
    second, third = grams >> 16 & 0xFFFF, grams >> 32
    terms = np.stack([grams & 0xFFFF, 32 * (second > 0), second, 32 * (third > 0), third], axis=1).astype("<u4")
    places, which = np.unique(murmur3(np.char.encode(terms.view("<U5")[:, 0], "utf-8")) % features, return_inverse=True)
    return Vectors.sparse(features, places, np.bincount(which, times))


class GramCounts(Transformer, HasInputCol, HasOutputCol, HasNumFeatures, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the vector of ``gram_counts`` of a text column."""

    def __init__(self, inputCol: str | None = None, outputCol: str | None = None, numFeatures: int | None = None):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol, numFeatures=numFeatures)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = self.getNumFeatures()
        count = F.udf(lambda text: gram_counts(text, features), VectorUDT(), useArrow=False)
        return dataset.withColumn(self.getOutputCol(), count(F.col(self.getInputCol())))
