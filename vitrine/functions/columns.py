"""Column expressions shared by the jobs: paths, names, routing, base64 and vectors.

All of them are built from Spark's own SQL functions, so they stay inside
whole-stage code generation and run in the executor JVMs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Production folder of product photos; catalog rows name files inside it.
IMAGE_DIR = "/mnt/media/product_images/all_images"
# Root under which uploaded archive members are unpacked (members carry "all_images/...").
MEDIA_ROOT = "/mnt/media/product_images"

# A request text longer than this many characters is a base64 photo, not free text.
IMAGE_ROUTING_THRESHOLD = 512


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_file_scheme(path: Column | str) -> Column:
    """Drops a leading ``file:`` so listings and catalog paths compare as plain strings."""
    return F.regexp_replace(col_(path), r"^file:", "")


def image_name(path: Column | str) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(col_(path), "/", -1)


def product_id_from_name(name: Column | str) -> Column:
    """Integer before the first ``.`` of a file name; null when empty, not digits or too large."""
    stem = F.substring_index(col_(name), ".", 1)
    return F.when(stem.rlike(r"^[0-9]+\z"), stem.try_cast("bigint"))


def product_id_from_path(path: Column | str) -> Column:
    return product_id_from_name(image_name(path))


def catalog_path(image: Column | str, image_dir: str = IMAGE_DIR) -> Column:
    """Expected file path of a catalog ``Image`` name; null when the name is null."""
    return F.concat(F.lit(image_dir.rstrip("/") + "/"), col_(image))


def top_level_jpg(path: Column | str, image_dir: str = IMAGE_DIR) -> Column:
    """True for a plain path directly inside ``image_dir`` whose name ends in ``.jpg``.

    Names starting with ``.`` are hidden and left out; case matters, so ``.JPG`` is out.
    """
    prefix = image_dir.rstrip("/") + "/"
    p = col_(path)
    name = F.substring(p, len(prefix) + 1, 1 << 30)
    return (
        p.startswith(prefix)
        & ~name.contains("/")
        & ~name.startswith(".")
        & name.endswith(".jpg")
    )


def n_chars(text: Column | str) -> Column:
    """Length in characters (code points)."""
    return F.length(col_(text))


def route(text: Column | str, threshold: int = IMAGE_ROUTING_THRESHOLD) -> Column:
    """'image' for text longer than ``threshold`` characters, 'text' otherwise, null for null."""
    n = n_chars(text)
    return F.when(n > threshold, F.lit("image")).when(n.isNotNull(), F.lit("text"))


def encode_base64(content: Column | str) -> Column:
    """Standard base64 without line breaks."""
    return F.regexp_replace(F.base64(col_(content)), r"[\r\n]", "")


def is_strict_base64(text: Column | str) -> Column:
    """Standard alphabet, no white space, length a multiple of 4, at most two '=' at the end."""
    t = col_(text)
    return (F.length(t) % 4 == 0) & t.rlike(r"^[A-Za-z0-9+/]*={0,2}\z")


def decode_base64(text: Column | str) -> Column:
    """Bytes of strict standard base64 text; null for anything else."""
    t = col_(text)
    return F.when(is_strict_base64(t), F.try_to_binary(t, F.lit("base64")))


def ascii_words(text: Column | str) -> Column:
    """Maximal runs of ASCII letters of the lower-cased text."""
    return F.regexp_extract_all(F.lower(col_(text)), F.lit(r"([a-z]+)"), 1)


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product in double of two equally long arrays."""
    return F.aggregate(
        F.zip_with(col_(a), col_(b), lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, v: acc + v,
    )


def norm(a: Column | str) -> Column:
    return F.sqrt(dot(a, a))


def cosine(a: Column | str, b: Column | str) -> Column:
    """Cosine similarity in double; 0 when either vector has norm 0."""
    na, nb = norm(a), norm(b)
    return F.when((na == 0) | (nb == 0), F.lit(0.0)).otherwise(dot(a, b) / (na * nb))


def all_finite(a: Column | str) -> Column:
    return F.forall(col_(a), lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))) & x.isNotNull())


def all_zero(a: Column | str) -> Column:
    return F.forall(col_(a), lambda x: x == 0)
