"""Sentence vectors for posts from a caller-supplied encoder.

With an encoder, rows are sent to it in Arrow batches through Spark ML's
``predict_batch_udf`` (the encoder is built once per Python worker). Without
one, every row gets a zero vector of the requested size, computed in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIM = 768


def embed_text(df: DataFrame, col: str, make_encoder: Callable | None = None, dim: int = DIM,
               batch_size: int = 32, out: str = "embedding") -> DataFrame:
    """Add ``out``: the encoder's vector for ``col``, or zeros of length ``dim``.

    ``make_encoder()`` must return a function mapping a NumPy array of strings
    (one batch) to an array of shape ``(batch, dim)``.
    """
    if make_encoder is None:
        return df.withColumn(out, F.array_repeat(F.lit(0.0).cast("float"), dim))
    from pyspark.ml.functions import predict_batch_udf
    encode = predict_batch_udf(make_encoder, return_type=T.ArrayType(T.FloatType()),
                               batch_size=batch_size, input_tensor_shapes=None)
    return df.withColumn(out, encode(F.coalesce(F.col(col), F.lit(""))))
