"""Encoders map images and texts into one vector space for search.

An encoder is a small picklable object with an ``encoder_id``, a ``dim`` and two batch
methods. Spark ships it to executors inside an Arrow-batched pandas UDF, so a model is
loaded once per Python worker and applied to whole batches.

``Hist64Encoder`` is a deterministic colour-histogram encoder: cheap, exact and
predictable, so the pipeline can be checked end to end. It says nothing about
retrieval quality. ``SentenceTransformerEncoder`` wraps a pretrained CLIP model for
production use and is only imported when used.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

VECTOR = T.ArrayType(T.FloatType())

# Colour words of the histogram encoder and the 64-bin cell each one votes for
# (cell = 16*(r//64) + 4*(g//64) + b//64 of the colour's bin centre).
HIST64_COLOUR_BINS = {
    "black": 0,
    "white": 63,
    "grey": 42,
    "gray": 42,
    "red": 48,
    "green": 8,
    "blue": 7,
    "yellow": 60,
    "pink": 58,
    "orange": 52,
    "purple": 18,
}


class Encoder:
    encoder_id: str = ""
    dim: int = 0

    def encode_images(self, images: Sequence[tuple[int, int, bytes]]) -> np.ndarray:
        """Vectors for decoded RGB images given as (width, height, packed rgb bytes)."""
        raise NotImplementedError

    def encode_texts(self, texts: Sequence[str]) -> np.ndarray:
        raise NotImplementedError

    def text_column(self, text: Column) -> Column | None:
        """Optional native Spark expression for text vectors; None to use ``encode_texts``."""
        return None


class Hist64Encoder(Encoder):
    """64-bin colour histogram: bin 16*(r//64) + 4*(g//64) + b//64 counts pixels.

    A text votes once per colour word (maximal runs of ASCII letters, lower-cased) for
    that colour's bin; text without colour words is the zero vector.
    """

    encoder_id = "hist64"
    dim = 64

    def encode_images(self, images):
        out = np.zeros((len(images), 64), dtype=np.float32)
        for i, (w, h, rgb) in enumerate(images):
            px = np.frombuffer(rgb, dtype=np.uint8).reshape(-1, 3)
            bins = (px[:, 0] >> 6).astype(np.int64) * 16 + (px[:, 1] >> 6) * 4 + (px[:, 2] >> 6)
            out[i] = np.bincount(bins, minlength=64)
        return out

    def encode_texts(self, texts):
        import re

        out = np.zeros((len(texts), 64), dtype=np.float32)
        for i, t in enumerate(texts):
            for word in re.findall(r"[a-z]+", t.lower()):
                b = HIST64_COLOUR_BINS.get(word)
                if b is not None:
                    out[i, b] += 1
        return out

    def text_column(self, text: Column) -> Column:
        words = F.regexp_extract_all(F.lower(text), F.lit(r"([a-z]+)"), 1)
        lookup = F.create_map(*[x for k, v in HIST64_COLOUR_BINS.items() for x in (F.lit(k), F.lit(v))])
        bins = F.filter(F.transform(words, lambda w: F.element_at(lookup, w)), lambda b: b.isNotNull())
        zeros = F.array_repeat(F.lit(0.0).cast("float"), 64)
        # Fold only over the colour words found (usually none or one), not over all 64 bins.
        return F.aggregate(
            bins,
            zeros,
            lambda acc, b: F.transform(acc, lambda x, j: F.when(j == b, x + F.lit(1.0).cast("float")).otherwise(x)),
        )


class SentenceTransformerEncoder(Encoder):
    """Pretrained vision-language encoder (for example ``clip-ViT-B-32``).

    Needs ``sentence-transformers``, ``torch`` and ``Pillow`` on the executors; the
    model is loaded lazily, once per Python worker.
    """

    def __init__(self, model_name: str = "clip-ViT-B-32", encoder_id: str | None = None, dim: int = 512):
        self.model_name = model_name
        self.encoder_id = encoder_id or model_name
        self.dim = dim
        self._model = None

    def __getstate__(self):
        state = dict(self.__dict__)
        state["_model"] = None
        return state

    def _load(self):
        if self._model is None:
            from sentence_transformers import SentenceTransformer

            self._model = SentenceTransformer(self.model_name)
        return self._model

    def encode_images(self, images):
        from PIL import Image

        pics = [Image.frombytes("RGB", (w, h), bytes(rgb)) for w, h, rgb in images]
        return np.asarray(self._load().encode(pics, batch_size=128), dtype=np.float32)

    def encode_texts(self, texts):
        return np.asarray(self._load().encode(list(texts), batch_size=128), dtype=np.float32)


def image_vectors(encoder: Encoder, width: Column, height: Column, rgb: Column) -> Column:
    """Column of image vectors from decoded RGB, computed in Arrow batches on executors."""

    @pandas_udf(VECTOR)
    def _embed(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for w, h, rgb_ in batches:
            mask = rgb_.notna().to_numpy()
            result = pd.Series([None] * len(w), dtype=object)
            idx = np.flatnonzero(mask)
            if len(idx):
                vecs = encoder.encode_images([(int(w.iat[i]), int(h.iat[i]), rgb_.iat[i]) for i in idx])
                for j, i in enumerate(idx):
                    result.iat[i] = vecs[j]
            yield result

    return _embed(width, height, rgb)


def text_vectors(encoder: Encoder, text: Column) -> Column:
    """Column of text vectors; native when the encoder offers an expression."""
    native = encoder.text_column(text)
    if native is not None:
        return F.when(text.isNotNull(), native)

    @pandas_udf(VECTOR)
    def _embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            mask = texts.notna().to_numpy()
            result = pd.Series([None] * len(texts), dtype=object)
            idx = np.flatnonzero(mask)
            if len(idx):
                vecs = encoder.encode_texts([texts.iat[i] for i in idx])
                for j, i in enumerate(idx):
                    result.iat[i] = vecs[j]
            yield result

    return _embed(text)
