"""Encode whole texts through a tokenizer, running it once per distinct piece of text that no token crosses."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A space after any character that some library takes for white space.
SPACE_AFTER_SPACE = (r"[\x{0009}-\x{000d}\x{001c}-\x{0020}\x{0085}\x{00a0}\x{1680}\x{180e}\x{2000}-\x{200f}"
                     r"\x{2028}-\x{202f}\x{205f}-\x{206f}\x{3000}\x{feff}] ")
CACHE_ENTRIES = 750_000
ENCODE_AT_ONCE = 4096
JOINED = 256
BYTE_LEVEL_SPACE = "\u0120"  # how byte-level vocabularies write a space
SENTENCE_SIGNS = tuple(".,;:!?")


class PieceCache:
    """What `encode` makes of pieces of text, kept between batches, for `limit` pieces at most.

    Pieces are kept in two halves. When the newer half is full it becomes the older one, whose pieces are
    forgotten with the next change unless they were used in between.
    """

    def __init__(self, encode: Callable[[Sequence[str]], Sequence], limit: int = CACHE_ENTRIES):
        self.newer: dict = {}
        self.older: dict = {}
        self.encode, self.limit = encode, limit

    def look_up(self, pieces: list[str]) -> list:
        found = list(map(self.newer.get, pieces))
        missing = [i for i, x in enumerate(found) if x is None]
        if missing:
            if len(self.newer) + len(missing) > self.limit // 2:
                self.newer, self.older = {}, self.newer
            asked = [pieces[i] for i in missing]
            kept = list(map(self.older.get, asked))
            made = iter(self.encode([p for p, x in zip(asked, kept) if x is None]))
            kept = [next(made) if x is None else x for x in kept]
            self.newer.update(zip(asked, kept))
            for i, x in zip(missing, kept):
                found[i] = x
        return found


def distinct_pieces(split: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """For split texts: where each text's pieces start, the number of each piece, and the distinct pieces."""
    coded = split.flatten().dictionary_encode()
    offsets = np.concatenate([[0], np.cumsum(np.asarray(pc.list_value_length(split)), dtype=np.int64)])
    return offsets, np.asarray(coded.indices, dtype=np.int64), coded.dictionary.to_numpy(zero_copy_only=False).tolist()


def gather(parts: list[bytes], which: np.ndarray, width: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The concatenation of parts[w] for w in `which` as numbers, and where each of them starts and ends."""
    flat = np.frombuffer(b"".join(parts), dtype=width)
    sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) // width.itemsize
    begins = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    ends = np.concatenate([[0], np.cumsum(sizes[which])])
    return flat[np.repeat(begins[which] - ends[:-1], sizes[which]) + np.arange(ends[-1])], ends


class TextEncoder:
    """Token ids of whole texts as the tokenizers library gives them without added special tokens.

    Byte-level tokenizers never merge across the start of a run of white space, and tokenizers that drop
    white space never merge across it. Texts are cut there and each distinct piece is encoded once. Other
    tokenizers, and texts with runs of white space that a cut would break, go through the library whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        # A task has one core; the library's own threads would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        steps = spec["pre_tokenizer"] or {}
        steps = steps.get("pretokenizers", [steps])
        rules = spec["normalizer"] or {"normalizers": []}
        rules = {rule["type"] for rule in rules.get("normalizers", [rules])}
        plain = spec["post_processor"] is None and not any(
            t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in spec["added_tokens"])
        self.keeps_space = plain and not rules and len(steps) == 1 and bool(
            steps[0].get("type") == "ByteLevel" and steps[0]["use_regex"] and not steps[0]["add_prefix_space"])
        self.drops_space = plain and rules <= {"NFC", "Replace", "Lowercase"} and bool(
            steps[0].get("type") == "Split" and steps[0]["behavior"] == "Removed" and steps[0]["invert"]
            and steps[0]["pattern"].get("Regex", "").endswith(r"[^\s\p{L}\p{N}]+"))
        self.width = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        # Tokens that show where a piece ends: the last ones of words, or those with a space, which open the next piece.
        vocabulary, self.marks = self.tokenizer.get_vocab(), np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        suffix = spec["model"].get("end_of_word_suffix") or "\n"
        self.marks[[i for token, i in vocabulary.items()
                    if (token.endswith(suffix) if self.drops_space else token[0] == BYTE_LEVEL_SPACE)]] = True
        self.plain = PieceCache(self._encode_pieces if self.drops_space else self._encode)
        self.spaced = PieceCache(self._encode_pieces)

    def _encode(self, texts: Sequence[str], at_once: int = ENCODE_AT_ONCE) -> list[bytes]:
        made: list[bytes] = []
        for at in range(0, len(texts), at_once):  # the library's results are large: hold few at a time
            found = self.tokenizer.encode_batch_fast(texts[at: at + at_once], add_special_tokens=False)
            made.extend([array(self.width.char, x.ids).tobytes() for x in found])
        return made

    def _marks_in(self, piece: str) -> int:
        """How many marked tokens a piece has at least, or 0 if it can't be joined to others."""
        if self.keeps_space:
            return int(piece.strip() == piece != "")
        return 1 if piece.isalpha() else 2 if piece[-1:] in SENTENCE_SIGNS and piece[:-1].isalpha() else 0

    def _encode_pieces(self, pieces: Sequence[str]) -> list[bytes]:
        """The ids of each piece, with the space before it where the tokenizer keeps spaces.

        A call of the library costs more than a short piece, so many pieces are joined to one text, and marked
        tokens show where each one ends. If a text has more marks than its pieces need, they are encoded one by one.
        """
        made: dict[str, bytes] = {}
        lead, size = " " * self.keeps_space, self.width.itemsize
        marks = list(map(self._marks_in, pieces))
        whole, marks = [p for p, n in zip(pieces, marks) if n], np.array([n for n in marks if n], dtype=np.int64)
        texts = [lead + " ".join(whole[at: at + JOINED]) for at in range(0, len(whole), JOINED)]
        for at, raw in zip(range(0, len(whole), JOINED), self._encode(texts, ENCODE_AT_ONCE // JOINED)):
            marked = self.marks[np.frombuffer(raw, dtype=self.width)]
            ends = np.flatnonzero(np.append(marked[1:], True) if self.keeps_space else marked) + 1
            last = np.cumsum(marks[at: at + JOINED])
            if len(ends) == last[-1]:
                ends = (ends[last - 1] * size).tolist()
                made.update(zip(whole[at: at + JOINED], [raw[a:b] for a, b in zip([0, *ends], ends)]))
        single = [p for p in pieces if p not in made]
        made.update(zip(single, self._encode([lead + p for p in single])))
        return [made[p] for p in pieces]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids start (one more entry for the end).

        A null text has no ids.
        """
        texts = pc.fill_null(texts, "")
        if self.drops_space:
            offsets, which, pieces = distinct_pieces(pc.ascii_split_whitespace(texts))
            parts = self.plain.look_up(pieces)
        else:
            whole = np.ones(len(texts), dtype=bool)
            if self.keeps_space:
                whole = np.array(pc.match_substring_regex(texts, SPACE_AFTER_SPACE))
            offsets, which, pieces = distinct_pieces(pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " "))
            heads = pc.if_else(pa.array(whole), "", pc.list_element(pc.split_pattern(texts, " ", max_splits=1), 0))
            first = self.plain.look_up(heads.to_pylist())
            for i, made in zip(np.flatnonzero(whole), self._encode(texts.filter(pa.array(whole)).to_pylist())):
                first[i] = made
            parts = self.spaced.look_up(pieces) + first
            which[offsets[:-1]] = len(pieces) + np.arange(len(texts))
        ids, ends = gather(parts, which, self.width)
        return ids, ends[offsets]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per tokenizer file and Python worker, so pieces stay known from task to task."""
    return TextEncoder(path)
