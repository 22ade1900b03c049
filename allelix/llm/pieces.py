"""SentencePiece encoding with byte offsets, and decoding.

Text is normalised by the longest prefixes that the model's compiled character map
knows; each normalised character remembers where it came from, so every piece can be
projected back to the bytes of the original text. Merges never cross a border that no
piece of the vocabulary crosses, such as that between a word and the comma behind it, so
each stretch between such borders is merged once and remembered.
"""

from __future__ import annotations

import heapq
import re
import struct
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from allelix.llm.text import Remembered, gathered, records

MARK = "▁"
LATIN = "A-Za-zÀ-ɏ"
#: (border that no piece may cross, stretches between such borders in texts whose marks are spaces), finest first.
CUTS = [(re.compile(border), re.compile(stretch, re.S)) for border, stretch in (
    (f"[^{MARK}]{MARK}|[{LATIN}][^{LATIN}{MARK}]|[^{LATIN}{MARK}][{LATIN}]", f" *[{LATIN}]+| *[^{LATIN} ]+| +"),
    (f"[^{MARK}]{MARK}", " +[^ ]*|[^ ]+"),
    (r"(?!)", ".+"))]
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
SHORT, NEVER = 48, float("-inf")


class CharacterMap:
    """Longest-prefix replacements of a compiled character map (a double-array trie and its strings)."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = array("I", blob[4:4 + size])
        self.strings = blob[4 + size:]

    def longest(self, source: bytes, at: int) -> tuple[str, int] | None:
        """The replacement of the longest known prefix of ``source[at:]`` and its length in bytes."""
        found, node, units = None, 0, self.units
        base = self._offset(units[0])
        for end in range(at, len(source)):
            node = base ^ source[end]
            unit = units[node]
            if unit & 0x800000FF != source[end]:
                break
            base = node ^ self._offset(unit)
            if unit >> 8 & 1:
                found = units[base] & 0x7FFFFFFF, end + 1 - at
        if found is None:
            return None
        return self.strings[found[0]:self.strings.index(b"\0", found[0])].decode(), found[1]

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << ((unit & 1 << 9) >> 6)


class PieceCoder:
    """Encodes and decodes with one byte-pair model."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        trainer, self.spec = proto.trainer_spec, proto.normalizer_spec
        if trainer.model_type != trainer.BPE or trainer.treat_whitespace_as_suffix or not self.spec.escape_whitespaces \
                or any(p.type == USER_DEFINED for p in proto.pieces):
            raise ValueError("only byte-pair models with leading word marks and no user-defined pieces are supported")
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.bytes = [i for i, p in enumerate(proto.pieces) if p.type == BYTE] if trainer.byte_fallback else []
        self.unknown, self.begin, self.end = trainer.unk_id, trainer.bos_id, trainer.eos_id
        self.stretch = next(stretch for border, stretch in CUTS if not any(map(border.search, self.ids)))
        self.map = CharacterMap(self.spec.precompiled_charsmap) if self.spec.precompiled_charsmap else None
        self.library = SentencePieceProcessor(model_proto=model)
        self.stretches = Remembered(self._packed, 800_000)

    def normalized(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its characters (and its end) the byte it came from."""
        if not text:
            return "", np.zeros(1, np.uint32)
        if self.map is None and not self.spec.remove_extra_whitespaces:
            first = np.frombuffer(text.encode(), np.uint8)
            starts = np.append(np.flatnonzero(first & 0xC0 != 0x80), len(first)).astype(np.uint32)
            if self.spec.add_dummy_prefix:
                return MARK + text.replace(" ", MARK), np.insert(starts, 0, 0)
            return text.replace(" ", MARK), starts
        source, at, out, starts = text.encode(), 0, [], []
        trim = self.spec.remove_extra_whitespaces
        after_space = trim
        while at < len(source):
            found = self.map.longest(source, at) if self.map else None
            if found is None:
                width = 1 if source[at] < 0x80 else 2 if source[at] < 0xE0 else 3 if source[at] < 0xF0 else 4
                found = source[at:at + width].decode(), width
            new = found[0].lstrip(" ") if after_space else found[0]
            if new:
                out.append(new)
                starts += [at] * len(new)
                after_space = trim and new.endswith(" ")
            at += found[1]
        norm, end = "".join(out), len(source)
        if trim and norm.endswith(" "):
            short = norm.rstrip(" ")
            end = starts[len(short)]
            norm, starts = short, starts[:len(short)]
        if not norm:
            return "", np.zeros(1, np.uint32)
        if self.spec.add_dummy_prefix:
            norm, starts = " " + norm, [starts[0], *starts]
        return norm.replace(" ", MARK), np.array([*starts, end], np.uint32)

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """Ids with begin and end, and each id's first source byte and the end of the last, both as packed uint32."""
        norm, source = self.normalized(text)
        parts = self.stretch.findall(norm.replace(MARK, " "))  # with spaces, Python remembers most of them in half the memory
        pieces = np.frombuffer(b"".join([self.stretches[s] for s in parts]), "<u4").reshape(-1, 2)
        borders = source[np.concatenate([[0, 0], np.cumsum(pieces[:, 1]), [len(norm)]]).astype(np.int64)]
        ids = struct.pack("<I", self.begin) + pieces[:, 0].tobytes() + struct.pack("<I", self.end)
        return ids, borders.astype("<u4").tobytes()

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())

    def _packed(self, stretch: str) -> bytes:
        """The id and the width of each piece in turn, as uint32."""
        found = []
        for piece in self.merged(stretch.replace(" ", MARK)):
            if piece in self.ids or not self.bytes:
                found += [self.ids.get(piece, self.unknown), len(piece)]
            else:
                *raw, last = piece.encode()
                for b in raw:
                    found += [self.bytes[b], 0]
                found += [self.bytes[last], 1]
        return struct.pack(f"<{len(found)}I", *found)

    def _merged_short(self, text: str) -> list[str]:
        """The same for a few characters, without a queue: keeps the score of every neighbouring pair."""
        score, parts = self.scores.get, list(text)
        pairs = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while pairs and (best := max(pairs)) > NEVER:
            at = pairs.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = score(parts[at - 1] + parts[at], NEVER)
            if at < len(pairs):
                pairs[at] = score(parts[at] + parts[at + 1], NEVER)
        return parts

    def merged(self, text: str) -> list[str]:
        """Join neighbours into pieces, best score first and leftmost among equals."""
        if len(text) <= SHORT:
            return self._merged_short(text)
        parts: list[str] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(parts):
                pair = parts[left] + parts[after[left]]
                if pair in self.scores:
                    heapq.heappush(queue, (-self.scores[pair], left, pair))

        for i in range(len(parts) - 1):
            offer(i)
        while queue:
            _, left, pair = heapq.heappop(queue)
            right = after[left]
            if not parts[left] or right >= len(parts) or parts[left] + parts[right] != pair:
                continue  # one of the two has been merged meanwhile
            parts[left], parts[right] = pair, ""
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [p for p in parts if p]


@lru_cache(maxsize=1)
def shared_coder(model: bytes) -> PieceCoder:
    """The coder of a Python worker; later tasks of the worker find its stretches remembered."""
    return PieceCoder(model)


ENCODED = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()), ("offsets", pa.binary()),
                     ("decoded", pa.string())])


def encode_pieces(documents: DataFrame, model_path: str, decode: bool = True) -> DataFrame:
    """Encode every whole text and, unless ``decode`` is off, decode it again.

    Returns doc_id, n_tokens (begin and end included), ids, offsets (both packed little-endian
    uint32; id i stems from the source bytes ``offsets[i]`` to ``offsets[i + 1]``) and decoded.
    A null text counts as empty; an empty text gives the begin and end ids alone. Repeated rows and
    null ids are encoded like any other row; further columns are ignored.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def encoded(batches):
        coder = shared_coder(model)

        def rows():
            for doc_id, text in records(batches, "doc_id", "text"):
                ids, offsets = coder.encode(text or "")
                decoded = coder.decode(ids) if decode else None
                yield 2 * len(ids) + len(decoded or ""), (doc_id, len(ids) // 4, ids, offsets, decoded)

        yield from gathered(rows(), ENCODED)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encoded, "doc_id long, n_tokens long, ids binary, offsets binary, decoded string")


def piece_digests(encoded: DataFrame) -> DataFrame:
    """One row per document: its number of tokens and the SHA-256 of its ids and of its decoded text."""
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
