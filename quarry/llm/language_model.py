"""Scoring text with a causal self-attention model over subword ids.

Words are lower-cased and cut into vocabulary pieces. A small attention network, trained in
numpy, predicts each piece from the pieces before it. It starts from some excerpts and then
learns from all training text, in tasks whose results are averaged. Long texts are read in overlapping
windows: every window repeats the end of the one before as context and scores only what
is new, so each piece is scored once. A word's probability mixes the network's with
the word's share of all training text, whose counts cover the whole corpus. Frequent
words' counts travel to the tasks; the others are joined by a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import textbytes
from quarry.llm.language_id import adam
from quarry.llm.pieces import MARKER, Pieces, default_model, ragged
from quarry.llm.samples import excerpts
from quarry.llm.tables import staged

WINDOW, NEW = 32, 24          # places of a window, and how many of them, the last ones, it scores
GROUPS = 32                   # of outputs, with as many outputs in each
CLASSES = GROUPS ** 2 - 2     # frequent pieces with an output of their own; the last two: any other piece, and the end
LANES = 64                    # windows worked on together; their arrays fit the processor's cache
SHARED = 256                  # input vectors that rare pieces combine, two for each piece
FREQUENT_WORDS = 1 << 18      # words whose counts are sent to the tasks at most
END = 1                       # stands for the hash of the end of a text


@dataclass
class Network:
    """A one-layer causal attention network over pieces, numbered as in the vocabulary; then come the end and the start of a text.

    An output is found in two steps, first its group and then its place in there. Every piece has an input of its own:
    frequent ones a vector, the others a sum of two vectors that no other piece adds up.
    """

    weights: list[np.ndarray]
    output: np.ndarray
    inputs: np.ndarray
    within: np.ndarray

    @classmethod
    def fresh(cls, counts: np.ndarray, size: int = 16, seed: int = 7) -> Network:
        """`counts`: how often each piece occurs; they fix the outputs and a rare piece's share of its output."""
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(counts), np.int64)
        rank[order] = np.arange(len(order))
        rare = np.maximum(rank - CLASSES, 0)
        shared = SHARED + rare.max(initial=0) // SHARED + 1
        own = CLASSES + 3
        output = np.append(np.minimum(rank, CLASSES), [CLASSES + 1, CLASSES + 1])
        inputs = np.stack((np.append(np.where(rank < CLASSES, rank, own + rare % SHARED), [CLASSES, CLASSES + 1]),
                           np.append(np.where(rank < CLASSES, CLASSES + 2, own + SHARED + rare // SHARED), [CLASSES + 2] * 2)))
        rest = np.where(rank >= CLASSES, counts + 0.5, 0)
        within = np.append(np.where(rank >= CLASSES, np.log(np.maximum(rest, 0.5) / max(rest.sum(), 1)), 0), [0, 0])
        draw = np.random.default_rng(seed)
        shapes = [(own + shared, size), (WINDOW, size), (size, size), (size, 2 * size), (size, size), (size, 2 * size), (2 * size, size), (GROUPS + 1, size + 1, GROUPS)]
        weights = [(draw.standard_normal(s) * (0.3 if k < 2 else s[-2] ** -0.5)).astype(np.float32) for k, s in enumerate(shapes)]
        return cls(weights, output, inputs, within)


_SEEN = np.tril(np.ones((NEW, WINDOW), np.float32), WINDOW - NEW)


def _merged(net: Network) -> tuple[np.ndarray, np.ndarray]:
    """The attention's matrices multiplied out: what a place asks of each other one's input, and what it adds to its own from them."""
    ask, tell, out = net.weights[2:5]
    size = len(ask)
    return ask @ tell[:, :size].T * np.float32(size ** -0.5), tell[:, size:] @ out


def _read(net: Network, given: np.ndarray) -> tuple[np.ndarray, ...]:
    """State at the scored places of each window, one row for each place; a place sees itself and earlier ones."""
    vector, place, _, _, _, up, down, _ = net.weights
    size = place.shape[1]
    asked, added = _merged(net)
    first, second = net.inputs[0].take(given), net.inputs[1].take(given)
    x = vector.take(first, 0)
    x += vector.take(second, 0)
    x += place
    new = x[:, -NEW:].reshape(-1, size)
    q = (new @ asked).reshape(-1, NEW, size)
    look = q @ x.transpose(0, 2, 1)
    np.clip(look, -40, 40, out=look)  # e**40 is far inside the range of the numbers used
    np.exp(look, out=look)
    look *= _SEEN
    look *= 1 / (look @ np.ones((WINDOW, 1), look.dtype))
    seen = (look @ x).reshape(-1, size)
    mid = seen @ added
    mid += new
    wide = mid @ up
    np.maximum(wide, 0, out=wide)
    state = wide @ down
    state += mid
    return state, wide, mid, seen, look, q, new, x, first, second


def _choose(last: np.ndarray, state: np.ndarray, output: np.ndarray) -> tuple[np.ndarray, ...]:
    """For states in the order of their outputs' groups: log probability of each output, both steps' exponentials and their
    sums, where the output's own stand in them, and the groups' edges."""
    group = output // GROUPS
    edges = np.searchsorted(group, np.arange(GROUPS + 1))
    scores = np.empty((2, len(state), GROUPS), state.dtype)
    np.matmul(state, last[GROUPS], out=scores[0])
    for g in np.flatnonzero(np.diff(edges)):
        np.matmul(state[edges[g]:edges[g + 1]], last[g], out=scores[1, edges[g]:edges[g + 1]])
    np.clip(scores, -40, 40, out=scores)
    rows = np.arange(0, scores[0].size, GROUPS)
    own = np.concatenate((rows + group, rows + (scores[0].size + output % GROUPS)))
    logs = scores.ravel().take(own).reshape(2, -1).sum(0)
    np.exp(scores, out=scores)
    total = scores @ np.ones((GROUPS, 1), scores.dtype)
    return logs - np.log(total[0] * total[1])[:, 0], scores, total, own, edges


def _by_group(state: np.ndarray, at: np.ndarray, output: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places `at` ordered by the groups of their outputs, and the states (with a constant for the bias) and outputs in that order."""
    order = np.argsort((output // GROUPS).astype(np.uint8), kind="stable")
    at = at[order]
    ordered = np.ones((len(order), state.shape[1] + 1), state.dtype)
    ordered[:, :-1] = state.take(at, 0)
    return at, ordered, output[order]


def _sum_rows(into: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each row at its place of `into`; places may repeat."""
    order = np.argsort(at.astype(np.uint16), kind="stable")
    at = at[order]
    starts = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    into[at[starts]] += np.add.reduceat(rows[order], starts, axis=0)


def gradients(net: Network, given: np.ndarray, wanted: np.ndarray, used: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean cross-entropy of the outputs over the used places, and its gradients."""
    vector, place, ask, tell, out, up, down, last = net.weights
    slopes = [np.zeros_like(w) for w in net.weights]
    parts = [slice(k, k + LANES) for k in range(0, len(given), LANES)]
    read = [_read(net, given[part]) for part in parts]
    states = np.concatenate([r[0] for r in read])
    at = np.flatnonzero(used)
    share = np.float32(1 / len(at))
    at, ordered, output = _by_group(states, at, net.output[wanted.ravel()[at]])
    logs, slope, total, own, edges = _choose(last, ordered, output)
    slope *= share / total
    slope.reshape(-1)[own] -= share
    d_last = slopes[7]
    d_last[GROUPS] = ordered.T @ slope[0]
    d_ordered = slope[0] @ last[GROUPS, :-1].T
    for g in np.flatnonzero(np.diff(edges)):
        part = slice(edges[g], edges[g + 1])
        d_last[g] = ordered[part].T @ slope[1, part]
        d_ordered[part] += slope[1, part] @ last[g, :-1].T
    d_states = np.zeros_like(states)
    d_states[at] = d_ordered
    for part, r in zip(parts, read, strict=True):
        _read_back(net, r, d_states[part.start * NEW:part.stop * NEW], slopes)
    return -float(logs.mean()), slopes


def _read_back(net: Network, read: tuple[np.ndarray, ...], d_state: np.ndarray, slopes: list[np.ndarray]) -> None:
    """Add to `slopes` what the slopes of some windows' states make of the weights that :func:`_read` uses."""
    _, _, ask, tell, out, up, down, _ = net.weights
    d_vector, d_place, d_ask, d_tell, d_out, d_up, d_down, _ = slopes
    state, wide, mid, seen, look, q, new, x, first, second = read
    size, (asked, added) = len(ask), _merged(net)
    d_wide = d_state @ down.T
    d_wide *= wide > 0
    d_mid = d_wide @ up.T
    d_mid += d_state
    d_seen = d_mid @ added.T
    shared = (d_seen * seen) @ np.ones((size, 1), seen.dtype)
    d_seen = d_seen.reshape(q.shape)
    d_look = d_seen @ x.transpose(0, 2, 1)
    d_look -= shared.reshape(-1, NEW, 1)
    d_look *= look
    d_q = (d_look @ x).reshape(-1, size)
    d_x = d_look.transpose(0, 2, 1) @ q
    d_x += look.transpose(0, 2, 1) @ d_seen
    d_x[:, -NEW:] += (d_mid + d_q @ asked.T).reshape(q.shape)
    rows = d_x.reshape(-1, size)
    _sum_rows(d_vector, first.ravel(), rows)
    rare = np.flatnonzero(second.ravel() != CLASSES + 2)
    if len(rare):
        _sum_rows(d_vector, second.ravel()[rare], rows[rare])
    d_place += d_x.sum(0)
    d_asked, d_added = new.T @ d_q * np.float32(size ** -0.5), seen.T @ d_mid
    d_ask += d_asked @ tell[:, :size]
    d_tell[:, :size] += d_asked.T @ ask
    d_tell[:, size:] += d_added @ out.T
    d_out += tell[:, size:].T @ d_added
    d_up += mid.T @ d_wide
    d_down += wide.T @ d_state


def windows(pieces: np.ndarray, offsets: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into overlapping windows: the piece before each place, and for the scored places theirs, whether they exist, and where.

    `start` stands before a text's first piece.
    """
    per_row = -(-np.diff(offsets) // NEW)
    owner = np.repeat(np.arange(len(per_row)), per_row)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    at = (offsets[:-1][owner] + nth * NEW)[:, None] + np.arange(NEW - WINDOW, NEW)
    used = at[:, -NEW:] < offsets[1:][owner][:, None]
    safe = np.clip(at, 0, max(len(pieces) - 1, 0))
    before = np.where(at > offsets[:-1][owner][:, None], pieces[np.maximum(safe - 1, 0)], start)
    return before, pieces[safe[:, -NEW:]], used, at[:, -NEW:]


def piece_logs(net: Network, pieces: np.ndarray, offsets: np.ndarray, lanes: int = 4 * LANES) -> np.ndarray:
    """Natural log probability of each piece given those before it in its text."""
    given, wanted, used, at = windows(pieces, offsets, len(net.output) - 1)
    out = net.within[pieces]
    for k in range(0, len(given), lanes):
        part = slice(k, k + lanes)
        counted = np.flatnonzero(used[part])
        states = np.concatenate([_read(net, given[part][j:j + LANES])[0] for j in range(0, lanes, LANES) if k + j < len(given)])
        counted, ordered, output = _by_group(states, counted, net.output[wanted[part].ravel()[counted]])
        out[at[part].ravel()[counted]] += _choose(net.weights[7], ordered, output)[0]
    return out


class Reader:
    """Texts as words and pieces. Words met before are looked up by their hash instead of being cut again."""

    KEPT = 1 << 20

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.forget()

    @classmethod
    def of_worker(cls, pieces: Pieces) -> Reader:
        """The reader kept with a broadcast vocabulary: a Python worker's later tasks know the words of its earlier ones."""
        if not hasattr(pieces, "reader"):
            pieces.reader = cls(pieces)
        return pieces.reader

    def forget(self) -> None:
        self.known, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.at = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def read(self, data: np.ndarray, offsets: np.ndarray) -> tuple[textbytes.Words, np.ndarray, np.ndarray]:
        """Words of the texts, the pieces of all words in turn, and each word's offset among them."""
        words = textbytes.Words(data, offsets)
        if len(self.known) > self.KEPT:
            self.forget()
        place, found = look_up(self.known, words.hash)
        new, first = np.unique(words.hash[~found], return_index=True)
        if len(new):
            first = np.flatnonzero(~found)[first]
            ids, at = self._cut(data, words.start[first], words.end[first])
            known, numbers = np.concatenate((self.known, new)), np.concatenate((self.place, len(self.place) + np.arange(len(new))))
            self.ids, self.at = np.concatenate((self.ids, ids)), np.concatenate((self.at, self.at[-1] + at[1:]))
            order = np.argsort(known, kind="stable")
            self.known, self.place = known[order], numbers[order]
            place, _ = look_up(self.known, words.hash)
        return words, *ragged(self.ids, self.at, self.place[place])

    def _cut(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mark = np.frombuffer(MARKER.encode(), np.uint8)
        size = end - start + len(mark)
        at = np.concatenate(([0], np.cumsum(size)))
        place = np.arange(at[-1]) - np.repeat(at[:-1] + len(mark), size)
        letters = textbytes.LOWER[data[np.repeat(start, size) + np.maximum(place, 0)]]
        return self.pieces.encode_words(np.where(place < 0, mark[place % len(mark)], letters), at)


def look_up(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value lies in the ascending `known`, and whether it does."""
    if not len(known):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return place, known[place] == wanted


def with_ends(words: textbytes.Words, ids: np.ndarray, at: np.ndarray, end: int) -> tuple[np.ndarray, ...]:
    """Each text's pieces with `end` behind them, row offsets, each piece's token, and the tokens' hashes and row offsets.

    A text's tokens are its words and one end.
    """
    rows = len(words.of_row) - 1
    token_at = words.of_row + np.arange(rows + 1)
    tokens = np.full(token_at[-1], np.uint64(END))
    is_word = np.ones(len(tokens), bool)
    is_word[token_at[1:] - 1] = False
    tokens[is_word] = words.hash
    sizes = np.ones(len(tokens), np.int64)
    sizes[is_word] = np.diff(at)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    pieces = np.full(starts[-1], end)
    of_word = np.ones(len(pieces), bool)
    of_word[starts[token_at[1:] - 1]] = False
    pieces[of_word] = ids
    return pieces, starts[token_at], np.repeat(np.arange(len(tokens)), sizes), tokens, token_at


def train(texts: list[str], pieces: Pieces, counts: np.ndarray, steps: int = 700, lanes: int = 48, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit a network to some texts. `counts`: how often each piece occurs in all training text."""
    data, offsets = textbytes.utf8(pa.array(texts, pa.large_string()))
    net = Network.fresh(counts, seed=seed)
    read, piece_at, *_ = with_ends(*Reader(pieces).read(data, offsets), len(counts))
    given, wanted, used, _ = windows(read, piece_at, len(counts) + 1)
    memory, draw = {}, np.random.default_rng(seed)
    for step in range(steps if len(texts) else 0):
        picked = draw.integers(0, len(given), lanes)
        _, slopes = gradients(net, given[picked], wanted[picked], used[picked])
        adam(net.weights, slopes, memory, rate * (1 - step / steps) + 2e-4)
    return net


def train_on_all(net: Network, training: DataFrame, pieces: Broadcast, text: str = "text", rounds: int = 4, lanes: int = 192,
                 rate: float = 0.002) -> Network:
    """Go on training a network with every text of `training`, each in one of the rounds and each of its pieces once.

    In a round, each task starts from the same weights and learns from its texts. The
    next round starts from the mean of the tasks' weights, by the number of pieces they read.
    """
    end = len(net.output) - 2
    for turn in range(rounds):
        sent = training.sparkSession.sparkContext.broadcast(net)

        def learn(batches: Iterator[pa.RecordBatch], sent=sent, pace=rate / (turn + 1)) -> Iterator[pa.RecordBatch]:
            own = replace(sent.value, weights=[w.copy() for w in sent.value.weights])
            reader, memory, seen = Reader.of_worker(pieces.value), {}, 0
            for batch in batches:
                data, offsets = textbytes.utf8(batch.column(0))
                for first, last in textbytes.blocks(offsets):
                    at = offsets[first:last + 1]
                    read, piece_at, *_ = with_ends(*reader.read(data[at[0]:at[-1]], at - at[0]), end)
                    given, wanted, used, _ = windows(read, piece_at, end + 1)
                    order = np.random.default_rng(len(given)).permutation(len(given))
                    for part in np.array_split(order, -(-len(order) // lanes)):
                        adam(own.weights, gradients(own, given[part], wanted[part], used[part])[1], memory, pace)
                    seen += int(used.sum())
            if seen:
                values = np.concatenate([[1.0], *[w.ravel() for w in own.weights]]) * seen
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

        texts = training.where(F.pmod(F.xxhash64(text), F.lit(rounds)) == turn).select(text)
        summed = texts.mapInArrow(learn, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
        if len(summed):
            values = summed.sort_values("place")["value"].to_numpy()
            parts = np.split(values[1:] / values[0], np.cumsum([w.size for w in net.weights])[:-1])
            net = replace(net, weights=[p.reshape(w.shape).astype(w.dtype) for p, w in zip(parts, net.weights, strict=True)])
    return net


def token_counts(documents: DataFrame, pieces: Broadcast, text: str = "text") -> DataFrame:
    """How often each word (by hash), the end of a text and each piece occur in all documents: (`is_piece`, `word`, `n`)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, held = Reader.of_worker(pieces.value), np.zeros(len(pieces.value.score), np.int64)
        rows = lambda is_piece, word, n: pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(word), is_piece)), pa.array(word.view(np.int64)), pa.array(n)], ["is_piece", "word", "n"])
        for batch in batches:
            data, offsets = textbytes.utf8(batch.column(0))
            hashes = [np.full(batch.num_rows, END, np.uint64)]
            for a, b in textbytes.blocks(offsets):
                words, ids, _ = reader.read(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                hashes.append(words.hash)
                held += np.bincount(ids, minlength=len(held))
            yield rows(False, *np.unique(np.concatenate(hashes), return_counts=True))
        yield rows(True, np.flatnonzero(held), held[held > 0])

    return (documents.select(text).mapInArrow(count, "is_piece boolean, word long, n long")
            .groupBy("is_piece", "word").agg(F.sum("n").alias("n")))


def _frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words' hashes, ascending, and counts: all words above a count that at most FREQUENT_WORDS reach."""
    by_size = counts.groupBy(F.floor(F.log2("n") * 4).alias("size")).count().orderBy(F.desc("size")).collect()
    total, least = 0, None
    for row in by_size:
        total += row["count"]
        if total > FREQUENT_WORDS:
            break
        least = row["size"]
    rows = counts.where(F.floor(F.log2("n") * 4) >= least).toPandas() if least is not None else None
    if rows is None:
        return np.zeros(0, np.uint64), np.zeros(0)
    word, n = rows["word"].to_numpy().view(np.uint64), rows["n"].to_numpy().astype(float)
    order = np.argsort(word)
    return word[order], n[order]


def score_texts(documents: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text", model: str | None = None,
                sample: int = 3000, share: float = 0.5) -> DataFrame:
    """Log10 probability of each text under the model and under word frequencies alone.

    Returns `key`, `n_tokens` (words and one end), `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (word frequencies with half a count added) and `score` (the model: `share` of the
    attention network, the rest word frequencies, for each word). In the model, the words that training never
    saw share one half count, by how frequent the pieces are that spell them. Counts of words and pieces come from
    all of `training`. The network learns from all of it too, after a start on about `sample` texts. Null, empty and
    blank texts consist of their end. Each row is scored by itself, so keys may be null or repeat. Without
    training rows every token is unknown.
    """
    spark = documents.sparkSession
    pieces = Pieces.load(model or default_model())
    sent_pieces = spark.sparkContext.broadcast(pieces)
    both = staged(token_counts(training, sent_pieces, text))
    counts = both.where("not is_piece").select("word", "n")
    held = both.where("is_piece").toPandas()
    piece_counts = np.bincount(held["word"].to_numpy(np.int64), held["n"].to_numpy(float), len(pieces.score))
    sizes = counts.agg(F.sum("n").alias("tokens"), F.count("*").alias("words"), F.sum(F.when(F.col("word") == END, F.col("n"))).alias("texts")).first()
    tokens = sizes["tokens"] or 0
    scale = tokens + 0.5 * (sizes["words"] + 1)
    draw = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 40)) < F.lit((1 << 40) * sample // max(sizes["texts"] or 1, sample))
    drawn = training.where(draw & (F.length(text) > 0)).select(excerpts(text, 600, 2).alias("parts")).collect()
    net = train([part for row in drawn for part in row["parts"]], pieces, piece_counts)
    net = train_on_all(net, training, sent_pieces, text)
    spelled = np.append(np.log10((piece_counts + 0.5) / (piece_counts + 0.5).sum()), 0)  # the end takes no spelling
    sent = spark.sparkContext.broadcast((net, spelled, *_frequent(counts)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, spelled, known, n = sent.value
        reader = Reader.of_worker(sent_pieces.value)
        for batch in batches:
            data, offsets = textbytes.utf8(batch.column(1))
            for first, last in textbytes.blocks(offsets):
                at = offsets[first:last + 1]
                read, piece_at, of_token, token, token_at = with_ends(*reader.read(data[at[0]:at[-1]], at - at[0]), len(spelled) - 1)
                logs = np.bincount(of_token, piece_logs(net, read, piece_at), len(token)) / np.log(10)
                place, found = look_up(known, token)
                usual = np.where(found, (n[place] if len(known) else 0) + 0.5, 1) / scale
                mixed = np.where(found, np.log10(share * 10 ** logs + (1 - share) * usual), 0)
                row = np.repeat(np.arange(last - first), np.diff(token_at))
                add = lambda values: pa.array(np.bincount(row, values, last - first))
                left = np.concatenate(([0], np.cumsum(np.bincount(row[~found], minlength=last - first)))).astype(np.int32)
                new = ~found[of_token]
                spelling = np.bincount(of_token[new], spelled[read[new]], len(token))[~found]
                others = pa.StructArray.from_arrays([pa.array(token[~found].view(np.int64)), pa.array(logs[~found].astype(np.float32)),
                                                     pa.array(spelling.astype(np.float32))], ["word", "log", "spelling"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array(np.diff(token_at)), pa.array(np.bincount(row[found], minlength=last - first)),
                     add(np.where(found, np.log10(usual), 0)), add(mixed), pa.ListArray.from_arrays(pa.array(left), others)],
                    [key, "n_tokens", "n_known", "base_score", "score", "others"])

    kind = documents.schema[key].dataType.simpleString()
    scored = staged(documents.select(F.col(key), F.col(text)).mapInArrow(
        score, f"`{key}` {kind}, n_tokens long, n_known long, base_score double, score double, "
               "others array<struct<word: long, log: float, spelling: float>>").withColumn("_row", F.monotonically_increasing_id()))
    usual = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(scale))
    parts = [F.col("log").cast("double") + math.log10(share), usual + F.when(F.col("n").isNull(), F.col("spelling")).otherwise(0) + math.log10(1 - share)]
    larger, smaller = F.greatest(*parts), F.least(*parts)
    others = (scored.select("_row", F.explode("others").alias("o")).select("_row", "o.*").join(counts, "word", "left")
              .groupBy("_row").agg(F.count("n").alias("more_known"), F.sum(usual).alias("more_base"),
                                   F.sum(larger + F.log10(1 + F.pow(F.lit(10.0), smaller - larger))).alias("more_score")))
    plus = lambda a, b: (F.col(a) + F.coalesce(F.col(b), F.lit(0))).alias(a)
    return (scored.drop("others").join(others, "_row", "left")
            .select(key, "n_tokens", plus("n_known", "more_known"), F.lit(tokens).cast("long").alias("train_tokens"),
                    plus("base_score", "more_base"), plus("score", "more_score")))
