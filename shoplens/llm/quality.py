"""Text quality by compression: which kind of labelled text shortens a document more?

Two Zstandard dictionaries are built, from good and from bad labelled texts. A document
is compressed with both; the normalised difference of the two sizes, with the share of
the text that remains, becomes a probability by logistic regression.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounds of the sample that the model learns from: so many whole texts of either class,
# none longer than so many characters.
EXAMPLES_PER_CLASS = 2000
LONGEST_EXAMPLE = 20_000
DICTIONARY_BYTES = 32_768
# A long text adapts the compressor to itself, so texts are compressed in pieces.
PIECE_BYTES = 1024
ACCEPT = 0.3


def _pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "replace")
    return [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


class CompressionClassifier:
    """Probability that a text is good. ``fit`` needs some texts of both classes."""

    def __init__(self, good: bytes, bad: bytes, centre: np.ndarray, spread: np.ndarray, weights: np.ndarray):
        self.dictionaries, self.centre, self.spread, self.weights = (good, bad), centre, spread, weights

    @staticmethod
    def _compressors(dictionaries):
        return [zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False,
                                         write_dict_id=False) for d in dictionaries]

    @staticmethod
    def _sizes(texts, compressors) -> np.ndarray:
        """Normalised size difference and remaining share of each text; 0 and 1 for an empty one."""
        out = []
        for text in texts:
            pieces = _pieces(text)
            good, bad = (sum(len(c.compress(p)) for p in pieces) for c in compressors)
            out.append(((bad - good) / (bad + good), min(good, bad) / sum(map(len, pieces))) if pieces else (0.0, 1.0))
        return np.array(out, dtype=float).reshape(-1, 2)

    def _inputs(self, sizes: np.ndarray) -> np.ndarray:
        x = np.clip((sizes - self.centre) / self.spread, -8, 8)
        return np.column_stack([np.ones(len(x)), x, x**2, x[:, 0] * x[:, 1]])

    @classmethod
    def fit(cls, good: list[str], bad: list[str], odds: float = 1.0) -> CompressionClassifier:
        """Build the dictionaries from every other text and calibrate on those between.

        ``odds``: how many times likelier a good text is than a bad one where scores are used.
        """
        trained = []
        for texts in (good[::2], bad[::2]):
            samples = [p for t in texts for p in _pieces(t)]
            try:
                trained.append(zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes())
            except zstandard.ZstdError:  # too little text to select from: use it as it is
                trained.append(b"".join(samples)[-DICTIONARY_BYTES:])
        compressors = cls._compressors(trained)
        rest = good[1::2] or good, bad[1::2] or bad
        sizes = np.vstack([cls._sizes(t, compressors) for t in rest])
        label = np.repeat([1.0, 0.0], [len(t) for t in rest])
        model = cls(*trained, sizes.mean(axis=0), np.maximum(sizes.std(axis=0), 1e-6), np.zeros(6))
        x = model._inputs(sizes)
        for _ in range(50):
            p = 1 / (1 + np.exp(-x @ model.weights))
            slope = x.T @ (label - p) - 0.01 * model.weights
            model.weights = model.weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(6), slope)
        model.weights[0] += np.log(odds * (1 - label.mean()) / label.mean())
        return model

    def score(self, texts) -> np.ndarray:
        return 1 / (1 + np.exp(-self._inputs(self._sizes(texts, self._compressors(self.dictionaries))) @ self.weights))


def is_held_out(doc_id: str = "doc_id"):
    """True for the fifth of documents that no model learns from, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame) -> CompressionClassifier | None:
    """Fit a classifier to a bounded sample of labelled documents that are not held out.

    Ids label documents; rows without text, label or id are not learnt from, and repeated rows
    count once. None if one of the classes has no example. The driver receives at most
    ``EXAMPLES_PER_CLASS`` texts of each class, however many are labelled.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~is_held_out()).select(
        F.col("doc_id").alias("labelled"), "quality").dropDuplicates(["labelled"])
    texts = docs.where(F.length("text").between(1, LONGEST_EXAMPLE)).select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    usable = texts.select("doc_id", "key").join(known, F.col("doc_id") == F.col("labelled")).select("key", "quality").distinct()
    found = {r.quality: r["count"] for r in usable.groupBy("quality").count().collect()}
    if len(found) < 2:
        return None
    # Rows are drawn by a hash, so that hardly more of them than are used leave the workers.
    draw = F.pmod(F.xxhash64("key", F.lit("draw")), F.lit(1 << 40)) / (1 << 40)
    share = F.when(F.col("quality") == 1, F.lit(1.2 * EXAMPLES_PER_CLASS / found[1])).otherwise(F.lit(1.2 * EXAMPLES_PER_CLASS / found[0]))
    drawn = usable.withColumn("draw", draw).where(F.col("draw") < share).collect()
    chosen = [r for q in (1, 0) for r in sorted((r for r in drawn if r.quality == q), key=lambda r: (r.draw, r.key))[:EXAMPLES_PER_CLASS]]
    chosen = docs.sparkSession.createDataFrame([(r.key, r.quality) for r in chosen], "chosen bigint, quality int")
    sample = texts.join(F.broadcast(chosen), F.col("key") == F.col("chosen")).dropDuplicates(["key"]).orderBy("key").select("text", "quality").collect()
    good, bad = known.agg(F.count_if(F.col("quality") == 1), F.count_if(F.col("quality") == 0)).first()
    return CompressionClassifier.fit(*([r.text for r in sample if r.quality == q] for q in (1, 0)), odds=good / bad)


def score_quality(docs: DataFrame, model: CompressionClassifier | None) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely good) and ``predicted`` (1 from ``ACCEPT`` on).

    Every whole text is scored; null counts as empty. Without a model every score is 0.5.
    Columns of these names in ``docs`` are replaced.
    """
    kept = docs.drop("score", "predicted")
    if model is None:
        return kept.withColumns({"score": F.lit(0.5), "predicted": F.lit(1)})

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.score(texts.to_pylist()), pa.float64())

    by_text = F.arrow_udf(score, "double")
    return kept.withColumn("score", by_text("text")).withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
