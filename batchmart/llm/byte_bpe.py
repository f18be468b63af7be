"""Byte-level byte-pair encoding by a transducer that is built while it reads.

A sequence of tokens is a text's encoding exactly when every two neighbours are the encoding of their own
bytes. So the encoding of any prefix ends in the one token that fits the encoding before it, and bytes can
be read from left to right. A state of the transducer holds all positions where a token may still begin, each
with the tokens that lead there and are not written yet. Tokens that all positions have in common are written
at once, on the way to the next state, so output lags behind by a few bytes. States are made when a text first
leads to them and kept for later texts.

Decoding joins the tokens' bytes and feeds them to an incremental UTF-8 decoder, which holds back a character
that is cut by the end of a block of tokens.
"""

from __future__ import annotations

import base64
import codecs
import gc
import marshal
import re
from array import array
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from batchmart.llm.bpe import parts

# Words with the space before them, numbers, other signs, and white space, each encoded by itself. The fields are
# letters, digits and white space; plain ASCII text is split faster by the standard library and ranges.
SPLIT = r" ?(?:[{0}]++|[{1}]++)|'(?:[stmd]|re|ve|ll)| ?[^{2}{0}{1}]++|[{2}]+(?![^{2}])|[{2}]+"
STATES = 250_000        # states kept at most; then building starts anew
PAIRS = 170_000         # pairs of tokens known to fit or not, kept at most
OUTPUT = 32             # bits of a move's target below the number of the tokens written
STATE = (1 << OUTPUT) - 1
PIECES = 85_000         # encoded pieces after which those not met lately go
LONG_PIECE = 64         # characters; longer pieces are not kept
DECODED = 65_536        # tokens decoded at once


class Transducer:
    """Encodes pieces of bytes by the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # The two tokens whose merge makes each token; a single byte has none.
        halves = {token: self.merged(token, 2) for token in ranks}
        # Tokens that merging can lead to; others stand only for a piece of just their bytes.
        reached = {token: ranks[token] for token, found in halves.items() if len(found) <= 2}
        self.merges = {rank: tuple(ranks[half] for half in halves[token]) if len(token) > 1 else () for token, rank in reached.items()}
        # Their bytes as a tree: nodes that lead on have the lower numbers, and node << 8 | byte leads to the next.
        leading = dict.fromkeys(token[:i] for token in reached for i in range(len(token)))
        nodes = {text: node for node, text in enumerate([*leading, *(token for token in reached if token not in leading)])}
        self.leading = len(leading)
        self.next = {nodes[text[:-1]] << 8 | text[-1]: node for text, node in nodes.items() if text}
        self.ending = [reached.get(text) for text in nodes]
        self.restart()

    def restart(self) -> None:
        # A state: the last token written, and for each position where a token may begin the node of the bytes since
        # then and the tokens up to it; those of the last position are left to write if the piece ends here. Its
        # number leaves room for the next byte. A move's target holds above the state's number that of the tokens
        # written on the way, if any. States are kept as bytes, which take a quarter of the memory.
        self.packed: list[bytes] = []
        self.numbers: dict[bytes, int] = {}
        self.moves: dict[int, int] = {}
        self.written: list[tuple[int, ...]] = [()]
        self.outputs: dict[tuple[int, ...], int] = {}
        self.fitting: dict[int, bool] = {}
        self.number(-1, ((0, ()),))

    @property
    def states(self) -> dict[int, tuple]:
        """All states made since the last start, by number: last token, tokens to write at the end, positions."""
        found = {number: marshal.loads(state) for state, number in self.numbers.items()}
        return {number: (last, positions[-1][1], positions) for number, (last, positions) in found.items()}

    def number(self, *state) -> int:
        packed = marshal.dumps(state, 2)  # from version 3 on, equal states can have different bytes
        found = self.numbers.get(packed)
        if found is None:
            self.numbers[packed] = found = len(self.packed) << 8
            self.packed.append(packed)
        return found

    def output(self, tokens: tuple[int, ...]) -> int:
        found = self.outputs.get(tokens)
        if found is None:
            self.outputs[tokens] = found = len(self.written) << OUTPUT
            self.written.append(tokens)
        return found

    def merged(self, text: bytes, parts: int = 1) -> list[bytes]:
        """Plain merging of a token's bytes by lowest rank, until ``parts`` are left."""
        rank, none = self.ranks.get, len(self.tokens) + 2 ** 32
        found = [text[i:i + 1] for i in range(len(text))]
        ranks = [rank(a + b, none) for a, b in zip(found, found[1:])]
        while len(found) > parts and (lowest := min(ranks)) != none:
            i = ranks.index(lowest)
            found[i:i + 2] = [found[i] + found[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(found[i - 1] + found[i], none)
            if i < len(ranks):
                ranks[i] = rank(found[i] + found[i + 1], none)
        return found

    def fits(self, a: int, b: int) -> bool:
        """Whether the two tokens stay as they are when their bytes are encoded together.

        Takes back the merges that made the two, the latest first. If the parts that then touch have a
        merge that comes before the one taken back, it would have joined them across the border.
        """
        tokens, ranks, merges = self.tokens, self.ranks, self.merges
        pair, before, none = a << 32 | b, len(tokens), len(tokens)
        while (rank := ranks.get(tokens[a] + tokens[b], none)) >= before:
            parts_a, parts_b = merges[a], merges[b]
            if not parts_a and not parts_b:
                break
            # Equal merges happen from left to right, so of two equal tokens the right one came later, and
            # a merge across the border comes before an equal one to its right.
            if parts_a and (a > b or not parts_b):
                a, before = parts_a[1], a
            else:
                b, before = parts_b[0], b + 1
        self.fitting[pair] = fits = rank >= before
        return fits

    def move(self, move: int) -> int:
        """The state after one more byte, and whether tokens are written on the way."""
        byte = move & 255
        last, positions = marshal.loads(self.packed[move >> 8])
        step, ending, leading, fitting = self.next, self.ending, self.leading, self.fitting
        ended, still = None, []
        for node, path in positions:
            node = step.get(node << 8 | byte)
            if node is None:
                continue
            if ended is None and (rank := ending[node]) is not None:
                before = path[-1] if path else last
                fits = before < 0 or fitting.get(before << 32 | rank)
                if fits or fits is None and self.fits(before, rank):
                    ended = *path, rank
            if node < leading:
                still.append((node, path))
        still.append((0, ended))
        output = 0
        if still[0][1]:  # otherwise the first position follows the last token written, and there is nothing to write
            common = 0
            for tokens in zip(*[path for _, path in still]):
                if tokens.count(tokens[0]) < len(tokens):
                    break
                common += 1
            if common:
                last = ended[common - 1]
                output = self.output(ended[:common])
                still = [(node, path[common:]) for node, path in still]
            if still[0][1]:
                last = -1  # no longer needed, and states that differ in it alone are one
        found = self.number(last, tuple(still))
        self.moves[move] = found = found | output if output else found
        return found

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.packed) > STATES:
            self.restart()
        if len(self.fitting) > PAIRS:
            self.fitting.clear()
        at, ids, moves, written = 0, [], self.moves, self.written
        for byte in piece:
            move = at | byte
            try:
                at = moves[move]
            except KeyError:
                at = self.move(move)
            if at > STATE:
                ids += written[at >> OUTPUT]
                at &= STATE
        ids += marshal.loads(self.packed[at >> 8])[1][-1][1]
        return ids


class Pieces(dict):
    """Token ids of the pieces met lately, as int32 bytes."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = array("i", self.transducer.encode(piece.encode("utf-8", "replace"))).tobytes()
        if len(piece) <= LONG_PIECE:
            self[piece] = ids
        return ids

    def age(self) -> None:
        """Forget the pieces not met since the last call."""
        self.older = dict(self)
        self.clear()


class ByteBpe:
    """Encoder and decoder of one vocabulary: lines of a token in base64 and its rank."""

    def __init__(self, content: bytes):
        lines = (line.split() for line in content.splitlines() if line)
        self.tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        self.split = regex.compile(SPLIT.format(r"\p{L}", r"\p{N}", r"\s"))
        self.split_ascii = re.compile(SPLIT.format("A-Za-z", "0-9", r"\t-\r "))

    # Made when a text is first encoded, as decoding needs the tokens alone.
    @cached_property
    def transducer(self) -> Transducer:
        return Transducer({token: rank for rank, token in self.tokens.items()})

    @cached_property
    def pieces(self) -> Pieces:
        return Pieces(self.transducer)

    def forget(self) -> None:
        """Give back the encoder's memory; the next text to encode builds it anew."""
        for made in ("pieces", "transducer"):
            self.__dict__.pop(made, None)

    def ids(self, text: str) -> bytes:
        if len(self.pieces) > PIECES:
            self.pieces.age()
        pieces, split = self.pieces, self.split_ascii if text.isascii() else self.split
        return b"".join([pieces[p] for p in split.findall(text)])

    def text(self, ids: np.ndarray) -> str:
        """The decoded text; bytes that are no character become U+FFFD."""
        tokens, decoder = self.tokens, codecs.getincrementaldecoder("utf-8")("replace")
        found = [decoder.decode(b"".join([tokens[i] for i in ids[at:at + DECODED].tolist()])) for at in range(0, len(ids), DECODED)]
        return "".join(found) + decoder.decode(b"", final=True)


_LOADED: dict[int, ByteBpe] = {}


class ByteTokenizer:
    """A vocabulary file, ready to encode and decode columns on the executors. Its size is fixed by the vocabulary."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            self.content = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column | str) -> Column:
        """Token ids of each whole text as array<int>; a null text has none, like an empty one."""
        shared = self.content

        @F.arrow_udf("array<int>")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bpe = loaded(shared)
            for texts in parts(batches):
                ids = [bpe.ids(t) if t else b"" for t in texts.to_pylist()]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                yield pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), np.int32)))

        return token_ids(text)

    def decode(self, ids: Column | str) -> Column:
        """Text of each array of token ids; a null array gives empty text."""
        shared = self.content

        @F.arrow_udf("string")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bpe = loaded(shared)
            bpe.forget()  # this worker may have encoded before, and another one does so now
            for arrays in parts(batches):
                yield pa.array([bpe.text(x.values.to_numpy()) if x.is_valid else "" for x in arrays], pa.string())

        return decoded(ids)


def loaded(shared) -> ByteBpe:
    """The tokenizer of this Python worker, built once and kept with its states."""
    key = hash(shared.value)
    if key not in _LOADED:
        # States are very many small tuples without cycles; the usual search for cycles would take a third of the time.
        gc.set_threshold(200_000, 50, 100)
        _LOADED.clear()
        _LOADED[key] = ByteBpe(shared.value)
    return _LOADED[key]
