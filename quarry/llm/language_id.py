"""Language identification with a bidirectional gated recurrent network over bytes.

Two gated recurrent units read each window of a text's UTF-8 bytes, one from
either end. At every byte their states give a probability for each language;
a document's probabilities are the mean over all its bytes. The network is
trained in numpy by backpropagation through time on a bounded sample of
labelled texts, then scores all texts in Spark tasks, a window of every text
at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import textbytes
from quarry.llm.samples import balanced_sample, excerpts, label_counts

UNDETERMINED = "und"
_LANES = 2048


@dataclass
class Network:
    """Weights: byte inputs (2 directions x 3 gates x 256), recurrence, output layer.

    Arrays keep lanes (texts read side by side) last, so each gate is one contiguous block.
    """

    languages: list[str]
    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], units: int, seed: int = 7) -> Network:
        draw = np.random.default_rng(seed)
        return cls(languages,
                   (draw.standard_normal((2, 3 * units, 256)) * 0.3).astype(np.float32),
                   (draw.standard_normal((2, 3 * units, units)) / units ** 0.5).astype(np.float32),
                   (draw.standard_normal((2, len(languages), units)) * 0.1).astype(np.float32),
                   np.zeros((len(languages), 1), np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.bias]


def _step(net: Network, state: np.ndarray, bytes_: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
    """Both directions read one byte in every lane. Gates: update, reset, candidate."""
    units = state.shape[1]
    given = np.empty((2, 3 * units, state.shape[2]), np.float32)
    for way in (0, 1):
        np.take(net.inputs[way], bytes_[way], axis=1, out=given[way], mode="clip")
    recalled = net.recurrent @ state
    gates = given[:, :2 * units]
    gates += recalled[:, :2 * units]
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates += 1
    gates *= 0.5
    update, reset = gates[:, :units], gates[:, units:]
    recalled = recalled[:, 2 * units:]
    candidate = given[:, 2 * units:]
    candidate += reset * recalled
    np.tanh(candidate, out=candidate)
    new = state - candidate
    new *= update
    new += candidate
    return new, update, reset, candidate, recalled


def position_scores(net: Network, windows: np.ndarray) -> np.ndarray:
    """Unnormalised language scores of every byte: (bytes of a window, languages, windows)."""
    width, lanes = windows.shape
    windows = windows.astype(np.intp)
    scores = np.zeros((width, len(net.languages), lanes), np.float32) + net.bias
    state = np.zeros((2, net.recurrent.shape[2], lanes), np.float32)
    for t in range(width):
        state = _step(net, state, (windows[t], windows[width - 1 - t]))[0]
        scores[t] += net.output[0] @ state[0]
        scores[width - 1 - t] += net.output[1] @ state[1]
    return scores


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Over the languages, in place."""
    scores -= scores.max(1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(1, keepdims=True)
    return scores


def gradients(net: Network, windows: np.ndarray, used: np.ndarray, label: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean cross-entropy over the used bytes and its gradients, by backpropagation through time."""
    width, lanes = windows.shape
    windows = windows.astype(np.intp)
    states, kept = [np.zeros((2, net.recurrent.shape[2], lanes), np.float32)], []
    scores = np.zeros((width, len(net.languages), lanes), np.float32) + net.bias
    for t in range(width):
        new, *rest = _step(net, states[-1], (windows[t], windows[width - 1 - t]))
        states.append(new)
        kept.append(rest)
        scores[t] += net.output[0] @ new[0]
        scores[width - 1 - t] += net.output[1] @ new[1]
    slope, rows = _softmax(scores), np.arange(lanes)
    loss = float(-(np.log(slope[:, label, rows] + 1e-9) * used).sum() / used.sum())
    slope[:, label, rows] -= 1
    slope *= (used / used.sum())[:, None].astype(np.float32)

    d_inputs, d_recurrent, d_output, d_bias = (np.zeros_like(w) for w in net.weights())
    d_bias += slope.sum((0, 2))[:, None]
    carried = np.zeros_like(states[0])
    by_byte = np.empty((2, width, lanes, net.recurrent.shape[1]), np.float32)
    for t in reversed(range(width)):
        here = np.stack((slope[t], slope[width - 1 - t]))
        d_output += here @ states[t + 1].transpose(0, 2, 1)
        carried += net.output.transpose(0, 2, 1) @ here
        update, reset, candidate, recalled = kept[t]
        d_candidate = carried * (1 - update) * (1 - candidate ** 2)
        d_update = carried * (states[t] - candidate) * update * (1 - update)
        d_reset = d_candidate * recalled * reset * (1 - reset)
        by_byte[:, t] = np.concatenate((d_update, d_reset, d_candidate), 1).transpose(0, 2, 1)
        back = np.concatenate((d_update, d_reset, d_candidate * reset), 1)
        d_recurrent += back @ states[t].transpose(0, 2, 1)
        carried = carried * update + net.recurrent.transpose(0, 2, 1) @ back
    for way, read in enumerate((windows, windows[::-1])):
        order = np.argsort(read, axis=None, kind="stable")
        ordered = read.ravel()[order]
        first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        d_inputs[way][:, ordered[first]] = np.add.reduceat(by_byte[way].reshape(len(order), -1)[order], first).T
    return loss, [d_inputs, d_recurrent, d_output, d_bias]


def adam(weights: list[np.ndarray], slopes: list[np.ndarray], memory: dict, rate: float) -> None:
    """One step of the Adam optimiser, in place."""
    memory["t"] = memory.get("t", 0) + 1
    for k, (w, g) in enumerate(zip(weights, slopes, strict=True)):
        m, v = memory.get(k, (0.0, 0.0))
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        memory[k] = m, v
        w -= (rate * (m / (1 - 0.9 ** memory["t"])) / (np.sqrt(v / (1 - 0.99 ** memory["t"])) + 1e-8)).astype(w.dtype)


def train(texts: list[str], labels: list[str], units: int = 8, width: int = 64, steps: int = 300,
          lanes: int = 192, rate: float = 0.02, seed: int = 7) -> Network:
    """Fit a network to labelled texts, each cut into windows of `width` bytes."""
    languages = sorted(set(labels))
    windows, used, owner = _windows([t.encode() for t in texts], width)
    label = np.array([languages.index(x) for x in labels])[owner]
    net, memory, draw = Network.fresh(languages, units, seed), {}, np.random.default_rng(seed)
    by_label = [np.flatnonzero(label == k) for k in range(len(languages))]
    by_label = [rows for rows in by_label if len(rows)]
    for step in range(steps if by_label else 0):
        picked = np.concatenate([draw.choice(rows, max(1, lanes // len(by_label))) for rows in by_label])
        _, slopes = gradients(net, windows[:, picked], used[:, picked], label[picked])
        adam(net.weights(), slopes, memory, rate * (1 - step / steps) + 1e-3)
    return net


def _windows(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.array([len(t) for t in texts], np.int64)
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    return cut(np.frombuffer(b"".join(texts), np.uint8), offsets, width)


def cut(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cover every text with windows: bytes (width, windows), which bytes are text, and each window's row."""
    lengths = np.diff(offsets)
    per_row = -(-lengths // width)
    owner = np.repeat(np.arange(len(lengths)), per_row)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    at = offsets[:-1][owner] + nth * width
    places = np.arange(width)[:, None] + at
    used = places < offsets[1:][owner]
    bytes_ = data[np.minimum(places, max(len(data) - 1, 0))] if len(data) else np.zeros(places.shape, np.uint8)
    return np.where(used, bytes_, np.uint8(32)), used, owner


def probabilities(net: Network, data: np.ndarray, offsets: np.ndarray, width: int = 128) -> np.ndarray:
    """Each text's mean language probabilities over all its bytes (rows x languages)."""
    windows, used, owner = cut(data, offsets, width)
    total = np.zeros((len(offsets) - 1, len(net.languages)))
    for at in range(0, len(owner), _LANES):
        part = slice(at, at + _LANES)
        scores = _softmax(position_scores(net, windows[:, part]))
        pooled = np.einsum("wkl,wl->lk", scores, used[:, part].astype(np.float32))
        np.add.at(total, owner[part], pooled)
    return total / np.maximum(np.diff(offsets), 1)[:, None]


def identify_languages(documents: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text",
                       label: str = "lang", per_language: int = 200, units: int = 8, carry: list[str] | None = None) -> DataFrame:
    """Predict each document's language: `key`, `lang_pred`, `score` (probability of that language).

    `carry` names the columns to return beside the prediction instead of `key` alone.

    The network learns from `training`: `per_language` texts of each language,
    four excerpts of each. Every byte of every document is then labelled.
    A null text, an empty text or one without a letter gives `und` with score 0;
    so does every text when `training` has no labelled row. Rows come back as
    often as they come in; columns other than `key` and `text` are ignored.
    """
    counts = label_counts(training, label)
    sample = balanced_sample(training.where(F.length(text) > 0), label, key, counts, per_language)
    drawn = sample.select(F.col(label).alias("label"), excerpts(text, 256, 4).alias("parts")).collect()
    pairs = [(part, row["label"]) for row in drawn for part in row["parts"]]
    net = train([p for p, _ in pairs], [x for _, x in pairs], units)

    carry = carry or [key]
    rows = documents.select(*carry, F.col(text).alias("__text"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("__lettered"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = textbytes.utf8(batch.column(len(carry)))
            lettered = batch.column(len(carry) + 1).to_numpy(zero_copy_only=False)
            best = np.zeros(len(lettered))
            names = np.full(len(lettered), UNDETERMINED, object)
            for first, last in textbytes.blocks(offsets) if net.languages else ():
                at = offsets[first:last + 1]
                chances = probabilities(net, data[at[0]:at[-1]], at - at[0])
                names[first:last] = np.array(net.languages, object)[chances.argmax(1)]
                best[first:last] = chances.max(1)
            names[~lettered], best[~lettered] = UNDETERMINED, 0.0
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(carry)], pa.array(names, pa.string()), pa.array(np.clip(best, 0, 1))],
                                             [*carry, "lang_pred", "score"])

    kinds = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in carry)
    return rows.mapInArrow(score, f"{kinds}, lang_pred string, score double")


def with_known_language(documents: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents whose language can be told, learned from those that name it in `lang`; a null `lang` is filled in.

    Texts without a letter go, as do those of which no language is at least `least` probable.
    """
    found = identify_languages(documents, documents, carry=documents.columns).where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*documents.columns)
