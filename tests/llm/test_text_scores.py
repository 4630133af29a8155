"""Text scoring against plain loops, finite differences and rows that repeat."""

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import language_model as lm
from quarry.llm import textbytes
from quarry.llm.pieces import Pieces


def small_network(pieces=1500, seed=3):
    counts = np.random.default_rng(seed).integers(0, 900, pieces).astype(float)
    net = lm.Network.fresh(counts, seed=seed)
    net.weights = [w.astype(float) for w in net.weights]
    return net, counts


def slow_log(net, pieces, place):
    """Log probability of the piece at `place`, one window and one place at a time."""
    vector, position, ask, tell, out, up, down, last = net.weights
    size, start = position.shape[1], place // lm.NEW * lm.NEW - (lm.WINDOW - lm.NEW)
    given = [pieces[k - 1] if k > 0 else len(net.output) - 1 for k in range(start, place + 1)]
    x = [vector[net.inputs[0, p]] + vector[net.inputs[1, p]] + position[k] for k, p in enumerate(given)]
    look = np.exp([x[-1] @ ask @ (y @ tell[:, :size]) / np.sqrt(size) for y in x])
    mid = x[-1] + sum(a * (y @ tell[:, size:]) for a, y in zip(look / look.sum(), x, strict=True)) @ out
    state = np.append(mid + np.maximum(mid @ up, 0) @ down, 1)
    share = lambda scores, k: scores[k] - np.log(np.exp(scores).sum())
    group, nth = divmod(net.output[pieces[place]], lm.GROUPS)
    return share(state @ last[lm.GROUPS], group) + share(state @ last[group], nth) + net.within[pieces[place]]


def test_each_piece_is_scored_once_as_plain_loops_do():
    net, counts = small_network()
    sizes = [1, 70, 0, 24, 25, 33]
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    pieces = np.random.default_rng(1).integers(0, len(counts) + 1, offsets[-1])
    expected = [slow_log(net, pieces[a:b], k) for a, b in zip(offsets, offsets[1:], strict=False) for k in range(b - a)]
    assert lm.piece_logs(net, pieces, offsets, lanes=2) == pytest.approx(np.array(expected))


def test_probabilities_of_all_pieces_add_up_to_one():
    net, counts = small_network()
    before = [5, 1200, 7]
    total = sum(np.exp(lm.piece_logs(net, np.array([*before, k]), np.array([0, 4]))[-1]) for k in range(len(counts) + 1))
    assert total == pytest.approx(1)


def test_every_piece_has_an_input_of_its_own():
    net, counts = small_network(40_000)
    assert len(np.unique(net.inputs[:, :len(counts)], axis=1).T) == len(counts)


def test_gradients_match_finite_differences():
    net, counts = small_network()
    pieces = np.random.default_rng(2).integers(0, len(counts) + 1, 100)
    given, wanted, used, _ = lm.windows(pieces, np.array([0, 41, 100]), len(counts) + 1)
    slopes = lm.gradients(net, given, wanted, used)[1]
    for weight, slope in zip(net.weights, slopes, strict=True):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before, sides = weight[at], []
        for step in (1e-5, -1e-5):
            weight[at] = before + step
            sides.append(lm.gradients(net, given, wanted, used)[0])
        weight[at] = before
        assert slope[at] == pytest.approx((sides[0] - sides[1]) / 2e-5, rel=1e-4)


def test_gradients_do_not_depend_on_the_windows_worked_on_together(monkeypatch):
    net, counts = small_network()
    pieces = np.random.default_rng(4).integers(0, len(counts) + 1, 300)
    given, wanted, used, _ = lm.windows(pieces, np.array([0, 130, 300]), len(counts) + 1)
    loss, slopes = lm.gradients(net, given, wanted, used)
    monkeypatch.setattr(lm, "LANES", 3)
    other_loss, others = lm.gradients(net, given, wanted, used)
    assert other_loss == pytest.approx(loss)
    for slope, other in zip(slopes, others, strict=True):
        assert other == pytest.approx(slope, abs=1e-12)


def test_later_tasks_know_the_words_of_earlier_ones(monkeypatch):
    vocabulary = Pieces(["\u2581", "a", "b", *[f"<0x{b:02X}>" for b in range(256)]], [-1.0] * 259, list(range(3, 259)), [True] * 3 + [False] * 256)
    cut, encode = [], Pieces.encode_words
    monkeypatch.setattr(Pieces, "encode_words", lambda self, data, at: cut.append(len(at) - 1) or encode(self, data, at))
    read = lambda text: lm.Reader.of_worker(vocabulary).read(*textbytes.utf8(pa.array([text])))[1].tolist()
    first = read("ab ba ab")
    assert read("ab ba ab") == first == [0, 1, 2, 0, 2, 1, 0, 1, 2]
    assert read("ba aa") == [0, 2, 1, 0, 1, 1] and cut == [2, 1]


def test_repeated_and_null_keys_are_scored_row_by_row(spark, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT_WORDS", 1)  # so that words are looked up by the join
    rows = [(1, "river stone unseen"), (1, "river stone unseen"), (None, "river stone unseen"), (2, "river stone"), (3, "q" * 4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = lm.score_texts(docs, docs.where("doc_id = 2")).collect()
    same = [r for r in found if r["n_tokens"] == 4]
    assert len(found) == 5 and len(same) == 3 and len({tuple(r)[1:] for r in same}) == 1
    scale = 3 + 0.5 * 4
    assert same[0]["base_score"] == pytest.approx(3 * np.log10(1.5 / scale) + np.log10(0.5 / scale))
    assert same[0]["n_known"] == 3 and all(np.isfinite(r["score"]) and r["score"] < 0 for r in found)
