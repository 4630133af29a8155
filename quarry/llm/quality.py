"""Document quality from a byte-level convolutional network.

Every text is covered by overlapping chunks of bytes. Learned filters slide over
each chunk, the strongest answer of each filter in the chunk is kept
(max-pooling), and the chunks' scores are combined into one probability for the
document. The network is trained in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import textbytes
from quarry.llm.language_id import adam
from quarry.llm.samples import balanced_sample, excerpts, label_counts

WIDTH = 8        # bytes a filter sees
STRIDE = 4       # bytes between two of its places
CHUNK = 256      # bytes of a chunk
STEP = CHUNK - WIDTH + STRIDE  # neighbouring chunks share the bytes that keep every filter place covered


@dataclass
class Network:
    """Weights: byte vectors, filters over WIDTH of them, and the output layer."""

    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    base: np.ndarray

    @classmethod
    def fresh(cls, filters: int, size: int, seed: int = 7) -> Network:
        draw = np.random.default_rng(seed)
        return cls((draw.standard_normal((256, size)) * 0.5).astype(np.float32),
                   (draw.standard_normal((WIDTH * size, filters)) / (WIDTH * size) ** 0.5).astype(np.float32),
                   np.zeros(filters, np.float32), (draw.standard_normal(filters) * 0.1).astype(np.float32),
                   np.zeros(1, np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.vectors, self.filters, self.bias, self.output, self.base]


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping chunks (chunks x CHUNK, short ones padded with spaces) over all texts, and each one's row."""
    lengths = np.diff(offsets)
    per_row = np.where(lengths > 0, np.maximum(1, -(-(lengths - (CHUNK - STEP)) // STEP)), 0)
    owner = np.repeat(np.arange(len(lengths)), per_row)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    at = offsets[:-1][owner] + nth * STEP
    places = at[:, None] + np.arange(CHUNK)
    used = places < offsets[1:][owner][:, None]
    bytes_ = data[np.minimum(places, max(len(data) - 1, 0))] if len(data) else np.zeros(places.shape, np.uint8)
    return np.where(used, bytes_, np.uint8(32)), owner


def _pool(net: Network, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's strongest answer in each chunk, and the place (in strides) it came from."""
    size = net.vectors.shape[1]
    spots = CHUNK // WIDTH
    flat = net.vectors.take(parts.ravel(), 0).reshape(-1)
    even = (flat.reshape(-1, WIDTH * size) @ net.filters).reshape(len(parts), spots, -1)
    shifted = np.concatenate((flat[STRIDE * size:], flat[:STRIDE * size])).reshape(-1, WIDTH * size)
    odd = (shifted @ net.filters).reshape(len(parts), spots, -1)[:, :-1]  # the last would leave the chunk
    answers = np.concatenate((even, odd), 1)
    return answers, spots


def chunk_scores(net: Network, parts: np.ndarray) -> np.ndarray:
    """Log-odds of good quality for each chunk."""
    answers, _ = _pool(net, parts)
    return np.maximum(answers.max(1) + net.bias, 0) @ net.output + net.base[0]


def gradients(net: Network, parts: np.ndarray, label: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean cross-entropy over the chunks and its gradients; only each filter's strongest place learns."""
    size = net.vectors.shape[1]
    answers, spots = _pool(net, parts)
    best = answers.argmax(1)
    top = np.take_along_axis(answers, best[:, None], 1)[:, 0] + net.bias
    hidden = np.maximum(top, 0)
    chance = 1 / (1 + np.exp(-(hidden @ net.output + net.base[0])))
    loss = float(-np.log(np.where(label == 1, chance, 1 - chance) + 1e-9).mean())
    slope = ((chance - label) / len(label)).astype(np.float32)
    d_top = slope[:, None] * net.output * (top > 0)
    start = np.where(best < spots, best * WIDTH, (best - spots) * WIDTH + STRIDE)
    seen = parts[np.arange(len(parts))[:, None, None], start[..., None] + np.arange(WIDTH)]
    vectors = net.vectors[seen].reshape(len(parts), best.shape[1], WIDTH * size)
    d_filters = np.einsum("cf,cfw->wf", d_top, vectors)
    d_vectors = np.zeros_like(net.vectors)
    np.add.at(d_vectors, seen.reshape(len(parts), -1, WIDTH),
              (d_top[..., None] * net.filters.T).reshape(len(parts), -1, WIDTH, size))
    return loss, [d_vectors, d_filters, d_top.sum(0), hidden.T @ slope, slope.sum(keepdims=True)]


def train(texts: list[str], labels: list[int], odds: float = 1.0, filters: int = 16, size: int = 8,
          steps: int = 400, lanes: int = 256, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit a network on balanced batches, then shift its log-odds by the log of the labels' true `odds`."""
    raw = [t.encode() for t in texts]
    parts, owner = chunks(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    label = np.array(labels, np.int64)[owner]
    net, memory, draw = Network.fresh(filters, size, seed), {}, np.random.default_rng(seed)
    sides = [rows for rows in (np.flatnonzero(label == 0), np.flatnonzero(label == 1)) if len(rows)]
    for step in range(steps if sides else 0):
        picked = np.concatenate([draw.choice(rows, lanes // len(sides)) for rows in sides])
        _, slopes = gradients(net, parts[picked], label[picked])
        adam(net.weights(), slopes, memory, rate * (1 - step / steps) + 1e-4)
    net.base += np.float32(np.log(odds))
    return net


def document_scores(net: Network, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One probability per text: the logistic of its chunks' mean log-odds (an empty text: the base alone)."""
    rows = len(offsets) - 1
    parts, owner = chunks(data, offsets)
    total = np.zeros(rows)
    for at in range(0, len(owner), 512):
        np.add.at(total, owner[at:at + 512], chunk_scores(net, parts[at:at + 512]))
    count = np.bincount(owner, minlength=rows)
    mean = np.where(count > 0, total / np.maximum(count, 1), net.base[0])
    return 1 / (1 + np.exp(-mean))


def score_quality(documents: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality", per_label: int = 800, labels: DataFrame | None = None) -> DataFrame:
    """Score each document's quality: `key`, `score` (0 to 1, higher when label 1 is likelier).

    The network learns from `training`, rows of `text` and a 0/1 `label` (which may come from a table `labels` by `key`):
    `per_label` texts of each label, four excerpts of each. All bytes of every
    document are then scored. Null and empty texts get the score of a text
    without evidence. With no labelled row every score is 0.5. Rows come back as
    often as they come in; other columns are ignored.
    """
    source = training if labels is None else labels
    counts = {k: n for k, n in label_counts(source, label).items() if k in (0, 1)}
    sample = balanced_sample(source, label, key, counts, per_label)
    if labels is not None:  # about 2 * per_label rows, so their keys fit in every task
        sample = training.select(key, text).join(F.broadcast(sample.select(key, label)), key)
    sample = sample.where(F.length(text) > 0)
    drawn = sample.select(F.col(label).alias("label"), excerpts(text, CHUNK, 4).alias("parts")).collect()
    pairs = [(part, row["label"]) for row in drawn for part in row["parts"]]
    odds = counts[1] / counts[0] if len(counts) == 2 else 1.0
    net = train([p for p, _ in pairs], [x for _, x in pairs], odds) if pairs else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = textbytes.utf8(batch.column(1))
            out = np.full(batch.num_rows, 0.5)
            for first, last in textbytes.blocks(offsets) if net else ():
                at = offsets[first:last + 1]
                out[first:last] = document_scores(net, data[at[0]:at[-1]], at - at[0])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out)], [key, "score"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key), F.col(text)).mapInArrow(score, f"`{key}` {kind}, score double")
