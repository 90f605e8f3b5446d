"""Language of texts by a small convolutional network over bytes.

Filters two, three and four bytes wide slide over fixed-length windows of a
text; each filter keeps its largest response in the window, and a softmax layer
turns the responses into languages.  The network is trained here in numpy on a
bounded sample of labelled texts.  A text is read whole: its windows' log
probabilities are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WINDOW_BYTES = 512
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Labelled documents per language that the network learns from.
TEXTS_PER_LANGUAGE = 1_000
#: Characters taken from each of them.
EXCERPT = 4_000
UNDETERMINED = "und"
#: Windows run together; their responses fit a processor's cache.
WINDOWS_AT_ONCE = 16


def windows_of(text: bytes, length: int = WINDOW_BYTES) -> np.ndarray:
    """The text in rows of ``length`` bytes, A-Z lower-cased, the last row filled with zeros."""
    data = np.frombuffer(text.lower(), dtype=np.uint8)
    rows = max(1, -(-len(data) // length))
    return np.pad(data, (0, rows * length - len(data))).reshape(rows, length)


@dataclass
class ByteNetwork:
    """Weights: one row per byte value for each place of each filter width, and a softmax layer."""

    languages: list[str]
    filters: list[list[np.ndarray]]
    layer: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Largest response of each filter in each window, and where it was."""
        largest, places = [], []
        for tables in self.filters:
            span = windows.shape[1] - len(tables) + 1
            total = tables[0].take(windows[:, :span], axis=0)
            for at, table in enumerate(tables[1:], 1):
                total += table.take(windows[:, at : at + span], axis=0)
            largest.append(total.max(axis=1))
            places.append(total)
        return np.concatenate(largest, axis=1), places

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        parts = []
        for at in range(0, len(windows), WINDOWS_AT_ONCE):
            hidden = np.maximum(self.responses(windows[at : at + WINDOWS_AT_ONCE])[0], 0)
            scores = hidden @ self.layer + self.bias
            scores -= scores.max(axis=1, keepdims=True)
            parts.append(scores - np.log(np.exp(scores).sum(axis=1, keepdims=True)))
        return np.concatenate(parts)


def train(
    texts: list[bytes], labels: list[str], steps: int = 900, batch: int = 64, rate: float = 0.02, seed: int = 7
) -> ByteNetwork:
    """Fit the network by Adam on windows drawn from the texts, short excerpts among them."""
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.array([languages.index(label) for label in labels])
    by_language = [np.flatnonzero(target == k) for k in range(len(languages))]
    filters = [[random.normal(0, 0.1, (256, FILTERS)).astype(np.float32) for _ in range(w)] for w in WIDTHS]
    layer = random.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
    net = ByteNetwork(languages, filters, layer, np.zeros(len(languages), dtype=np.float32))
    weights = [t for tables in net.filters for t in tables] + [net.layer, net.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    length = WINDOW_BYTES // 4
    for step in range(1, steps + 1):
        truth = random.integers(0, len(languages), batch)
        windows = np.zeros((batch, length), dtype=np.uint8)
        for row, language in enumerate(truth):
            text = texts[random.choice(by_language[language])].lower()
            size = length if random.random() < 0.6 else int(random.integers(8, length))
            begin = int(random.integers(0, max(1, len(text) - size + 1)))
            piece = text[begin : begin + size]
            windows[row, : len(piece)] = np.frombuffer(piece, dtype=np.uint8)
        raw, totals = net.responses(windows)
        hidden = np.maximum(raw, 0)
        scores = hidden @ net.layer + net.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = scores / scores.sum(axis=1, keepdims=True)
        error[np.arange(batch), truth] -= 1
        error /= batch
        back = (error @ net.layer.T) * (raw > 0)
        slopes = []
        for k, total in enumerate(totals):
            place = total.argmax(axis=1)
            part = back[:, k * FILTERS : (k + 1) * FILTERS]
            for at in range(WIDTHS[k]):
                slope = np.zeros((256, FILTERS), dtype=np.float32)
                np.add.at(slope, (np.take_along_axis(windows, place + at, axis=1), np.arange(FILTERS)[None]), part)
                slopes.append(slope)
        slopes += [hidden.T @ error, error.sum(axis=0)]
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for weight, slope, m, v in zip(weights, slopes, first, second):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope * slope - v)
            weight -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return net


def fit_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> ByteNetwork | None:
    """Train on up to ``texts_per_language`` texts of each ``lang``, drawn by a hash of ``doc_id``.

    Rows without text or label are passed over; None if no row is left.
    """
    drawn = Window.partitionBy("lang").orderBy("draw", "doc_id")
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = (
        usable.select("doc_id", "lang", F.xxhash64("doc_id").alias("draw"))
        .withColumn("turn", F.row_number().over(drawn))
        .where(F.col("turn") <= texts_per_language)
        .select(F.col("doc_id").alias("drawn_id"))
    )
    # An excerpt from anywhere in the text, more than training draws from it.
    begin = (F.pmod(F.xxhash64("doc_id", F.lit("excerpt")), F.greatest(F.lit(1), F.length("text") - EXCERPT + 1)) + 1).cast("int")
    rows = (
        usable.join(F.broadcast(sample), F.col("doc_id") == F.col("drawn_id"), "left_semi")
        .select("doc_id", "lang", F.substring("text", begin, F.lit(EXCERPT)).alias("text"))
        .orderBy("doc_id")
        .collect()
    )
    return train([r.text.encode() for r in rows], [r.lang for r in rows]) if rows else None


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for every row, from the whole text.

    A text that is null or has no letter is ``und`` with score 1; without a
    network every other text is ``und`` with score 0.  ``score`` is the
    probability of the named language.  Other columns are ignored.
    """
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select("doc_id", F.when(lettered, F.col("text")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = [_name(network, text.as_py()) for text in batch.column(1)]
            names, scores = zip(*named) if named else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def _name(network: ByteNetwork | None, text: str | None) -> tuple[str, float]:
    """The likeliest language of a text and its probability."""
    if text is None or network is None:
        return UNDETERMINED, float(text is None)
    mean = network.log_probabilities(windows_of(text.encode())).mean(axis=0)
    likely = np.exp(mean - mean.max())
    return network.languages[int(mean.argmax())], float(likely.max() / likely.sum())


def is_held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def keep_identified(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The documents whose language the network can name.

    Rejects texts without letters and those where no language reaches
    ``least_score``.  Without labels to learn languages from, every text with
    a letter stays.  Rows keep their columns, and each is judged by its own
    text, whatever its ``doc_id``.
    """
    network = fit_languages(docs.where(~is_held_out()))
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    if network is None:
        return lettered
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([_name(network, t.as_py())[1] >= least_score for t in batch.column(place)], pa.bool_()))

    return lettered.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the two thirds that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify_languages(docs, fit_languages(docs.where(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
