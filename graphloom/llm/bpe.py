"""Byte-pair encoding with a tokenisation automaton.

The automaton's arcs are labelled with tokens and its state is the token read
last, so a path spells a text and lists its tokens.  It starts with one arc per
byte.  Each merge ``u v -> w``, taken in order, adds a gadget: arcs labelled
``w`` enter from wherever ``u`` could be read before ``v``, leave to wherever
``v`` led, and the arc from ``u`` to ``v`` is cut.  After the last merge only
the sequences that byte-pair encoding produces are still spelled, one for each
text.  The gadgets are kept as links to the arcs they copied (a full table would
have vocabulary x vocabulary entries) and an arc is looked up through them.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterator
from itertools import accumulate, islice

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from graphloom.session import ship_module

ship_module(__name__)

#: Most entries of each of a task's caches (words, arcs, moves) by default; about 90 MB.
KEPT = 500_000
#: Texts encoded at a time.
TEXTS = 200

#: The split into words that byte-level vocabularies of this kind expect.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def printable_bytes() -> dict[str, int]:
    """The characters that stand for bytes in a vocabulary file: visible Latin-1
    characters for themselves, all other bytes from U+0100 upwards in order."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class MergeAutomaton:
    """Deterministic automaton of the encodings of one vocabulary.

    ``labels`` are the byte strings of tokens by id, ``merges`` pairs of byte
    strings in order of precedence, as learnt from a corpus: a token's own bytes
    encode as that token.

    Tables of pairs have one integer as key, which takes half the memory of a tuple:
    ``node * 256 + byte`` for moves and ``first id * width + second id`` for tokens.
    """

    def __init__(self, labels: dict[int, bytes], merges: list[tuple[bytes, bytes]]):
        self.labels = labels
        ids = {b: i for i, b in labels.items()}
        self.width = width = max(labels, default=0) + 1
        self.made = array("i", [0]) * width  # by id: the merge that made the token, 0 for a byte
        self.parts = array("q", [0]) * width
        self.cut: dict[int, int] = {}
        self.arcs: dict[int, bool] = {}
        for rank, (a, b) in enumerate(merges, 1):
            pair, w = ids[a] * width + ids[b], ids[a + b]
            self.cut[pair] = rank
            if not self.made[w]:
                self.made[w], self.parts[w] = rank, pair
        self._suffix_table(ids)

    def _suffix_table(self, ids: dict[bytes, int]) -> None:
        """Byte transitions that keep the longest token ending at each position:
        ``move``, ``ends[node]`` (that token's id) and ``shorter[id]``
        (the next shorter token ending there; -1 when there is none)."""
        self.move: dict[int, int] = {}
        strings = [b""]
        for label in ids:
            node = 0
            for i, byte in enumerate(label, 1):
                if node * 256 + byte not in self.move:
                    self.move[node * 256 + byte] = len(strings)
                    strings.append(label[:i])
                node = self.move[node * 256 + byte]
        self.back = array("i", [0]) * len(strings)
        self.ends = array("i", [-1]) * len(strings)
        self.shorter = array("i", [-1]) * self.width
        children: list[list[tuple[int, int]]] = [[] for _ in strings]
        for step, child in self.move.items():
            children[step // 256].append((step % 256, child))
        queue = [0]
        for node in queue:
            for byte, child in children[node]:
                at = self.back[node]
                while node and at * 256 + byte not in self.move and at:
                    at = self.back[at]
                self.back[child] = self.move.get(at * 256 + byte, 0) if node else 0
                rest, whole = self.ends[self.back[child]], ids.get(strings[child])
                if whole is not None:
                    self.shorter[whole] = rest
                self.ends[child] = rest if whole is None else whole
                queue.append(child)
        self.moves_built = len(self.move)

    def trim(self, kept: int) -> None:
        """Forget looked-up arcs and moves once there are many; they can be found again."""
        if len(self.arcs) > kept:
            self.arcs.clear()
        if len(self.move) > self.moves_built + kept:
            self.move = dict(islice(self.move.items(), self.moves_built))

    def _move(self, node: int, byte: int) -> int:
        at = node
        while at and at * 256 + byte not in self.move:
            at = self.back[at]
        self.move[node * 256 + byte] = to = self.move.get(at * 256 + byte, 0)
        return to

    def arc(self, state: int, label: int) -> bool:
        """Whether ``label`` can be read in ``state``: follow the copied arcs back to
        the bytes they started from; a cut made while both ends existed removes it."""
        x, y, until = state, label, len(self.cut) + 2
        while True:
            if self.cut.get(x * self.width + y, until) < until:
                return False
            made_x, made_y = self.made[x], self.made[y]
            if not made_x and not made_y:
                return True
            if made_x > made_y:
                until, x = made_x, self.parts[x] % self.width
            else:  # of two equal merges in a row the left one wins
                until, y = made_y + 1, self.parts[y] // self.width

    def encode(self, word: bytes) -> list[int]:
        """Token ids of one word: every prefix of it ends in exactly one state."""
        move, ends, shorter, arcs, labels = self.move, self.ends, self.shorter, self.arcs, self.labels
        width = self.width
        states, node = [-1], 0
        for end, byte in enumerate(word, 1):
            to = move.get(node * 256 + byte)
            node = self._move(node, byte) if to is None else to
            label = ends[node]
            while label >= 0:
                start = end - len(labels[label])
                if not start:
                    break
                arc = states[start] * width + label
                known = arcs.get(arc)
                if known is None:
                    known = arcs[arc] = self.arc(states[start], label)
                if known:
                    break
                label = shorter[label]
            else:
                raise ValueError(f"no token for byte {byte:#x}")
            states.append(label)
        out, at = [], len(word)
        while at:
            out.append(states[at])
            at -= len(labels[states[at]])
        return out[::-1]

    def decode(self, ids: list[int]) -> bytes:
        """The text a path spells: its arc labels in order."""
        return b"".join(map(self.labels.__getitem__, ids))


class Tokenizer:
    """A vocabulary file's encoding: added tokens, split into words, automaton."""

    def __init__(self, spec: str, kept: int = KEPT):
        self.kept = kept
        data = json.loads(spec)
        model, to_byte = data["model"], printable_bytes()

        def raw(token: str) -> bytes:
            return bytes(to_byte[c] for c in token)

        self.added = {t["content"]: t["id"] for t in data.get("added_tokens") or []}
        labels = {i: raw(t) for t, i in model["vocab"].items() if t not in self.added}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else m for m in model["merges"]]
        self.automaton = MergeAutomaton(labels, [(raw(a), raw(b)) for a, b in merges])
        self.automaton.labels |= {i: t.encode() for t, i in self.added.items()}
        self.clear()

    def clear(self) -> None:
        """Empty the caches of encoded words, whose ids are kept as the bytes of an integer
        array: a tuple of integers takes several times the memory."""
        self.paths: dict[str, bytes] = {t: array("i", [i]).tobytes() for t, i in self.added.items()}
        self.older: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        """The words and added tokens of ``text`` in order, all encoded in ``paths``."""
        marks = "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))
        parts = regex.split(f"({marks})", text) if marks else [text]
        words: list[str] = []
        for i, part in enumerate(parts):
            words += [part] if i % 2 else regex.findall(SPLIT, part)
        if len(self.paths) > self.kept:  # words met again before the next change stay known
            paths = self.paths
            self.clear()
            self.older = paths
        self.automaton.trim(self.kept)
        for word in set(words).difference(self.paths):
            self.paths[word] = self.older.get(word) or array("i", self.automaton.encode(word.encode())).tobytes()
        return words

    def encode(self, text: str) -> list[int]:
        words = self.words(text)  # may start a new cache
        return array("i", b"".join(map(self.paths.__getitem__, words))).tolist()

    def decode(self, ids: list[int]) -> str:
        return self.automaton.decode(ids).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, vocabulary: str, ids: bool = False, kept: int = KEPT) -> DataFrame:
    """Encode and decode every document's whole text.

    ``vocabulary`` is the path of a byte-level vocabulary file (JSON) that the
    driver can read; its automaton, bounded by the vocabulary, goes to the tasks.
    A null text encodes as an empty one (no tokens).  Returns ``doc_id,
    n_tokens, ids_sha256, decoded_sha256`` and, with ``ids``, the token ids
    themselves (``token_ids``).  Memory holds the tokens of a few texts at a time
    besides the batch being read, and caches of at most ``kept`` entries: fewer save memory
    and take longer.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = file.read()

    tokenizer = Tokenizer(spec, kept)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[int, str] = {i: str(i) for i in tokenizer.automaton.labels}
        for part in (batch.slice(at, TEXTS) for batch in batches for at in range(0, batch.num_rows, TEXTS)):
            rows = []
            for text in part.column(1):
                found = tokenizer.encode(text.as_py() or "")
                listed = ",".join(map(names.__getitem__, found)).encode()
                spelled = tokenizer.decode(found).encode()
                rows.append((len(found), hashlib.sha256(listed).hexdigest(), hashlib.sha256(spelled).hexdigest())
                            + ((pa.array(found, pa.int32()),) if ids else ()))
            types = [pa.int64(), pa.string(), pa.string()]
            columns = [part.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), types))]
            if ids:
                lengths = pa.array([0, *accumulate(len(r[3]) for r in rows)], pa.int32())
                columns.append(pa.ListArray.from_arrays(lengths, pa.concat_arrays([r[3] for r in rows])))
            yield pa.RecordBatch.from_arrays(
                columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"][: len(columns)])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(encode, schema + (", token_ids array<int>" if ids else ""))
