"""JVM-side image codec: builds the small Java UDF jar and registers it with a session.

Decoding and JPEG encoding run in executor JVMs through ``javax.imageio``. The jar is
compiled from ``src/`` on first use (needs ``javac``) and shipped to executors with
``ADD JAR``; set ``VITRINE_CODEC_JAR`` to a prebuilt jar to skip compilation.
"""

from __future__ import annotations

import glob
import os
import shutil
import subprocess
import tempfile
import threading

from pyspark.sql import SparkSession
from pyspark.sql import types as T

DECODE_FN = "vitrine_decode_image"
ENCODE_JPEG_FN = "vitrine_encode_jpeg"

DECODED_TYPE = T.StructType(
    [
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("rgb", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ]
)

_HERE = os.path.dirname(os.path.abspath(__file__))
_LOCK = threading.Lock()
_JARS: dict[str, str] = {}


def _spark_jars() -> str:
    import pyspark

    home = os.environ.get("SPARK_HOME") or os.path.dirname(pyspark.__file__)
    return os.path.join(home, "jars", "*")


def build_jar(source_dir: str = os.path.join(_HERE, "src"), name: str = "vitrine-codec") -> str:
    """Compiles the Java sources of a folder into a jar, once a process, and returns its path.

    The jar is kept in ``build/`` beside the sources while they don't change, or in a
    temporary folder where the library is read-only; sessions send it to executors.
    """
    with _LOCK:
        if name in _JARS and os.path.exists(_JARS[name]):
            return _JARS[name]
        target = os.path.join(os.path.dirname(source_dir), "build")
        try:
            os.makedirs(target, exist_ok=True)
            with tempfile.TemporaryFile(dir=target):
                pass
        except OSError:
            target = tempfile.mkdtemp(prefix=f"{name}-")
        jar = os.path.join(target, f"{name}.jar")
        sources = sorted(glob.glob(os.path.join(source_dir, "**", "*.java"), recursive=True))
        newest = max(os.path.getmtime(s) for s in sources)
        if not (os.path.exists(jar) and os.path.getmtime(jar) >= newest):
            with tempfile.TemporaryDirectory(prefix="vitrine-classes-") as classes:
                subprocess.run(["javac", "-nowarn", "-cp", _spark_jars(), "-d", classes, *sources], check=True, capture_output=True)
                made = os.path.join(classes, "made.jar")
                subprocess.run(["jar", "cf", made, "-C", classes, "vitrine"], check=True, capture_output=True)
                with tempfile.NamedTemporaryFile(dir=target, suffix=".tmp", delete=False) as copy, open(made, "rb") as built:
                    shutil.copyfileobj(built, copy)
                os.replace(copy.name, jar)
        _JARS[name] = jar
        return jar


def ensure_codec(spark: SparkSession) -> None:
    """Registers the codec UDFs in this session (idempotent)."""
    if spark.catalog.functionExists(DECODE_FN) and spark.catalog.functionExists(ENCODE_JPEG_FN):
        return
    jar = os.environ.get("VITRINE_CODEC_JAR") or build_jar()
    spark.sql(f"ADD JAR '{jar}'")
    spark.udf.registerJavaFunction(DECODE_FN, "vitrine.codec.ImageCodec$Decode", DECODED_TYPE)
    spark.udf.registerJavaFunction(ENCODE_JPEG_FN, "vitrine.codec.ImageCodec$EncodeJpeg", T.BinaryType())
