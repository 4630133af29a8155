"""SentencePiece encoding and decoding of whole columns.

The vocabulary's pieces lie in a double-array trie over UTF-8 bytes. Each word is cut into the
pieces of the highest total log score (Viterbi). Characters that no piece covers
become byte pieces. A space is written as the marker U+2581, which starts a word;
since no piece goes on past such a start, words can be encoded one by one, and each
distinct word of a batch only once.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import textbytes

MARKER = "▁"
_MARK = np.frombuffer(MARKER.encode(), np.uint8)
_CELLS = 1 << 19  # word bytes held by one Viterbi table


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """A vocabulary: piece strings, log scores, byte pieces, and the trie's three arrays."""

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: list[int], plain: list[bool], unknown_cost: float = 10.0):
        self.bytes = [p.encode() for p in pieces]
        for value, k in enumerate(byte_ids):
            self.bytes[k] = bytes([value])
        self.byte_ids = np.array(byte_ids, np.int32)
        self.score = np.array(scores, np.float32)
        used = [k for k, ok in enumerate(plain) if ok and pieces[k]]
        self.unknown = np.float32((self.score[used].min() if used else 0) - unknown_cost)
        self._build({self.bytes[k]: k for k in used})
        self.flat = np.frombuffer(b"".join(self.bytes), np.uint8)
        self.flat_at = np.concatenate(([0], np.cumsum([len(b) for b in self.bytes])))

    @classmethod
    def load(cls, path: str, ranked: bool = True) -> Pieces:
        """Read a model file. `ranked`: its scores are merge ranks, which Zipf's law turns into log probabilities."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        scores = np.array([model.get_score(k) for k in ids])
        plain = [not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k)) for k in ids]
        if ranked:
            scores = -np.log(2 - np.minimum(scores, 0))
            scores -= np.log(np.exp(scores[plain]).sum())
        return cls([model.id_to_piece(k) for k in ids], list(scores), [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], plain)

    def _build(self, ids: dict[bytes, int]) -> None:
        """Place every trie node's children at free cells base[node] + byte."""
        children: dict[bytes, set[int]] = defaultdict(set)
        for piece in ids:
            for k in range(len(piece)):
                children[piece[:k]].add(piece[k])
        size = 3 * sum(map(len, children.values())) + 4096
        self.base, self.check, self.value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        taken = np.zeros(size, bool)
        taken[0] = True
        place, tried = {b"": 0}, defaultdict(lambda: 1)  # tried: where the last family of a size found room
        for prefix in sorted(children, key=lambda p: (len(p), p)):
            wanted = np.array(sorted(children[prefix]))
            at, start = -1, tried[len(wanted)]
            while at < 0:
                spots = start + np.flatnonzero(~taken[start:start + 1024]) - wanted[0]
                spots = spots[spots > 0]
                fits = ~taken[spots[:, None] + wanted].any(1)
                at, start = (int(spots[fits.argmax()]), start) if fits.any() else (-1, start + 1024)
            tried[len(wanted)] = start
            node = place.pop(prefix)
            self.base[node] = at
            taken[at + wanted] = True
            self.check[at + wanted] = node
            for byte in wanted:
                longer = prefix + bytes([byte])
                place[longer] = at + int(byte)
                self.value[at + int(byte)] = ids.get(longer, -1)

    def encode_words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best pieces of each word (byte ranges of `data`): ids of all words in turn, and their offsets."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        counts, found, at = np.zeros(len(lengths), np.int64), [], 0
        while at < len(order) and lengths[order[at]]:
            take = max(1, _CELLS // int(lengths[order[at]] + 1))
            part = order[at:at + take]
            part = part[lengths[part] > 0]
            word, ids = self._viterbi(data, offsets[part], lengths[part])
            np.add.at(counts, part[word], 1)
            found.append((part[word], ids))
            at += take
        if not found:
            return np.zeros(0, np.int32), np.zeros(len(lengths) + 1, np.int64)
        word, ids = (np.concatenate(x) for x in zip(*found, strict=True))
        return ids[np.argsort(word, kind="stable")], np.concatenate(([0], np.cumsum(counts)))

    def _viterbi(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For words sorted by falling length: (word, piece id) in reading order within each word."""
        longest = int(length[0])
        best = np.full((longest + 1, len(start)), -np.inf, np.float32)
        best[0] = 0
        piece = np.full((longest + 1, len(start)), -1, np.int32)
        back = np.zeros((longest + 1, len(start)), np.int32)
        for s in range(longest):
            live = np.flatnonzero(best[s, :np.searchsorted(-length, -s)] > -np.inf)
            if not len(live):
                continue
            lead = data[start[live] + s]
            width = np.minimum(1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0), length[live] - s)
            alone = np.zeros(len(start), bool)
            node, word, depth = np.zeros(len(live), np.int32), live, 0
            size = np.zeros(len(start), np.int32)
            size[live] = width
            while len(word):
                to = self.base[node] + data[start[word] + s + depth]
                kept = self.check[to] == node
                word, node = word[kept], to[kept]
                depth += 1
                value = self.value[node]
                ends = value >= 0
                hit, value = word[ends], value[ends]
                alone[hit[size[hit] == depth]] = True
                total = best[s, hit] + self.score[value]
                better = total > best[s + depth, hit]
                hit = hit[better]
                best[s + depth, hit], piece[s + depth, hit], back[s + depth, hit] = total[better], value[better], depth
                more = length[word] > s + depth
                word, node = word[more], node[more]
            lost = live[~alone[live]]
            total, to = best[s, lost] + self.unknown, s + size[lost]
            better = total > best[to, lost]
            lost, to = lost[better], to[better]
            best[to, lost], piece[to, lost], back[to, lost] = total[better], -1, size[lost]
        word, at, steps = np.arange(len(start)), length.astype(np.int64), []
        while len(word):
            size = back[at, word]
            at = at - size
            steps.append((word, at, size, piece[at + size, word]))
            word, at = word[at > 0], at[at > 0]
        word, at, size, ids = (np.concatenate(x) for x in zip(*steps[::-1], strict=True))
        order = np.lexsort((at, word))
        word, at, size, ids = word[order], at[order], size[order], ids[order]
        if (ids < 0).any():
            copies = np.where(ids < 0, size, 1)
            nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            word, at, ids = np.repeat(word, copies), np.repeat(at, copies) + nth, np.repeat(ids, copies)
            ids = np.where(ids < 0, self.byte_ids[data[np.minimum(start[word] + at, len(data) - 1)]], ids)
        return word, ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in turn, with row offsets. Null and empty texts have none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        marked = pc.replace_substring(texts, " ", MARKER)
        nothing, mark = pa.scalar("", pa.large_string()), pa.scalar(MARKER, pa.large_string())
        marked = pc.binary_join_element_wise(pc.if_else(pc.equal(texts, nothing), nothing, mark), marked, nothing)
        data, offsets = textbytes.utf8(marked)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        mark = np.zeros(len(data), bool)
        mark[:-2] = (data[:-2] == _MARK[0]) & (data[1:-1] == _MARK[1]) & (data[2:] == _MARK[2])
        begins = mark.copy()
        begins[3:] &= ~mark[:-3]
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(begins)
        bounds = np.concatenate((start, [len(data)]))
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
        unique, unique_at = textbytes.utf8(words.dictionary)
        ids, ids_at = self.encode_words(unique, unique_at)
        which = words.indices.to_numpy()
        out, out_at = ragged(ids, ids_at, which)
        return out, out_at[np.searchsorted(start, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Texts from piece ids: byte pieces joined, markers as spaces, the first marker dropped."""
        data, at = ragged(self.flat, self.flat_at, ids)
        rows = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(at[offsets]), pa.py_buffer(data)])
        spaced = pc.replace_substring(rows, MARKER.encode(), b" ")
        return pc.binary_replace_slice(spaced, 0, 1, b"").cast(pa.large_string())


def ragged(values: np.ndarray, offsets: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value lists numbered `which`, one after another, and their new offsets."""
    counts = np.diff(offsets)[which]
    at = np.concatenate(([0], np.cumsum(counts)))
    return values[np.repeat(offsets[which] - at[:-1], counts) + np.arange(at[-1])], at


def encode_documents(documents: DataFrame, model: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each document and decode it again: `key`, `pieces` (ids), `n_pieces`, `exact`.

    `exact` says whether decoding returns the text. It is false only for texts that hold the
    marker U+2581 itself, which comes back as a space. Null and empty texts have no pieces and are exact.
    `model` is a SentencePiece file readable where the job starts (default: see `default_model`).
    """
    sent = documents.sparkSession.sparkContext.broadcast(Pieces.load(model or default_model()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(1).cast(pa.large_string()), "")
            _, offsets = textbytes.utf8(texts)
            for first, last in textbytes.blocks(offsets, 8 * textbytes.BLOCK_BYTES):
                part = texts[first:last]
                ids, at = sent.value.encode(part)
                exact = pc.equal(sent.value.decode(ids, at), part)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids)),
                                                  pa.array(np.diff(at).astype(np.int32)), exact], [key, "pieces", "n_pieces", "exact"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key), F.col(text)).mapInArrow(encode, f"`{key}` {kind}, pieces array<int>, n_pieces int, exact boolean")
