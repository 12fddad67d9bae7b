"""Packing documents into training sequences with a steady mixture of sources.

Each source is a queue of its documents' tokens.  Deficit round-robin serves
the queues: a queue earns credit in proportion to its size and is served one
turn of tokens whenever it has earned it, so every window of the output holds
the sources in their proportions, to within a turn, and what a queue is owed
carries over to the next window wherever that window is built.  All queues run
dry together.

The order of turns has a closed form, so no task has to play the rounds: turn i
of a queue with n turns comes at time (i + 1/2) / n.  A sort by that time
places every turn.
"""

from __future__ import annotations

import string
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate, chain, count, groupby, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendlens.llm.running import running_total
from spendlens.llm.store import beside, settle

SEQUENCE = 2048
#: Tokens a queue gives at a time: a power of two that divides ``SEQUENCE``.
TURN = 256
END = 1
#: Words whose tokens a worker remembers.
REMEMBERED = 1_000_000
#: Characters of text whose words are held at a time.
AT_ONCE = 4_000_000


#: Letters of a range in which normal forms and lower case keep each letter one letter.
LETTERS = "".join(c for c in map(chr, range(ord("A"), 0x130)) if c.isalpha() and c not in "\u00aa\u00b5\u00ba")
#: Signs that may follow the letters of a plain word.
SIGNS = "".join(c for c in string.punctuation if c != "'")


@cache
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


class _Tokens:
    """Strings that get a number when they are first met, and the token ids of each."""

    def __init__(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids, self.begins, self.sizes = np.empty(0, "<u2"), np.empty(0, np.int64), np.empty(0, np.int64)

    def number(self, strings: Iterable[str], n: int) -> tuple[np.ndarray, list[str]]:
        """Numbers of ``n`` strings, and which of these are new; ``add`` must follow for each new one, in order."""
        known = len(self.numbers)
        found = np.fromiter(map(self.numbers.__getitem__, strings), np.int64, n)
        return found, list(islice(reversed(self.numbers), len(self.numbers) - known))[::-1]

    def add(self, ids: np.ndarray, sizes: np.ndarray, begins: np.ndarray | None = None) -> None:
        """Keep the ids of new strings, which lie on end unless ``begins`` says where."""
        begins = np.cumsum(sizes) - sizes if begins is None else begins
        self.begins = np.concatenate([self.begins, len(self.ids) + begins])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, ids])

    def of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many strings on end, and where each string's end, after a leading 0."""
        sizes = self.sizes[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.repeat(self.begins[numbers] - ends[:-1], sizes) + np.arange(ends[-1])], ends


class WordEncoder:
    """Token ids of texts, for tokenizers that never join words across white space.

    Ids are little-endian unsigned 16-bit numbers in bytes.  Most words are
    letters, perhaps with signs behind them: the tokens of either part are
    remembered, and so are those of whole words of another form.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer, self.lowered = Tokenizer.from_file(path), Tokenizer.from_file(path)
        if self.tokenizer.get_vocab_size() > 2**16:
            raise ValueError("the vocabulary needs more than 16 bits")
        self.closes = np.zeros(2**16, bool)
        self.closes[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        normal = self.tokenizer.normalizer
        #: Whether letters are lower-cased and end with a token that closes a word.
        self.parts_words = bool(self.closes.any() and normal and normal.normalize_str("\u00c0Z") == "\u00e0z")
        self.lowered.normalizer = None
        self.forget()

    def forget(self) -> None:
        """Give the memory of remembered words back."""
        self.words, self.parts = _Tokens(), _Tokens()
        self.parts.number([""], 1)
        self.parts.add(np.empty(0, "<u2"), np.zeros(1, np.int64))

    def encode(self, texts: list[str]) -> list[bytes]:
        blocks = groupby(zip(accumulate(map(len, texts)), texts), lambda pair: pair[0] // AT_ONCE)
        return [code for _, block in blocks for code in self._encode([text for _, text in block])]

    def _encode(self, texts: list[str]) -> list[bytes]:
        if len(self.words.numbers) + len(self.parts.numbers) > REMEMBERED:
            self.forget()
        words = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        said = words.flatten().dictionary_encode()
        ids, ends = self._different(said.dictionary).of(said.indices.to_numpy())
        cuts = ends[words.offsets.to_numpy()].tolist()
        return [ids[i:j].tobytes() for i, j in zip(cuts, cuts[1:])]

    def _different(self, words: pa.Array) -> _Tokens:
        """The tokens of different words, by their place: plain ones by their parts, others each for itself."""
        letters, signs = pc.utf8_rtrim(words, SIGNS), pc.utf8_ltrim(words, LETTERS)
        size, behind = pc.binary_length(words).to_numpy(), pc.binary_length(signs).to_numpy()
        # The gap before a text's first word or after its last one gives an empty word.
        plain = (pc.binary_length(letters).to_numpy() + behind == size) & ((behind < size) | (size == 0))
        if not self.parts_words:
            plain = size == 0
        halves = pa.concat_arrays([pc.utf8_lower(letters.filter(plain)), signs.filter(plain)]).dictionary_encode()
        parts = halves.dictionary.to_numpy(zero_copy_only=False)
        numbers, new = self.parts.number(parts, len(parts))
        if new:
            # Encoded as one text, which is faster: the token that closes a part shows where it ends.
            (code,) = self.lowered.encode_batch_fast([" ".join(new)], add_special_tokens=False)
            ids = np.array(code.ids, "<u2")
            self.parts.add(ids, np.diff(np.flatnonzero(self.closes[ids]) + 1, prepend=0))
        # Letters and signs of a word on end.
        joined, ends = self.parts.of(numbers[halves.indices.to_numpy().reshape(2, -1).T.ravel()])

        others = words.filter(~plain).to_numpy(zero_copy_only=False)
        numbers, new = self.words.number(others, len(others))
        if new:
            codes = [code.ids for code in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            self.words.add(np.fromiter(chain.from_iterable(codes), "<u2"), np.array([len(code) for code in codes], np.int64))
        rest, bounds = self.words.of(numbers)

        sizes, begins = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        sizes[plain], begins[plain] = np.diff(ends[::2]), ends[:-1:2]
        sizes[~plain], begins[~plain] = np.diff(bounds), len(joined) + bounds[:-1]
        found = _Tokens()
        found.add(np.concatenate([joined, rest]), sizes, begins)
        return found


def turns_of(start: int, length: int, total: int) -> list[tuple[int, int]]:
    """Where tokens ``start`` to ``start + length`` of a queue of ``total`` tokens are cut.

    Returns place and turn size of each piece, in order.  A queue is served in
    full turns, then what is left in smaller and smaller powers of two.
    """
    full = total - total % TURN
    pieces = [(at, TURN) for at in range(start - start % TURN, min(start + length, full), TURN)]
    at, size = full, TURN // 2
    while at < min(start + length, total):
        if total - at >= size:
            if at + size > start:
                pieces.append((at, size))
            at += size
        size //= 2
    return pieces


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    with_ids: bool = False,
) -> DataFrame:
    """Pack all rows into sequences of at most ``SEQUENCE`` tokens.

    A document is its token ids by the vocabulary file ``tokenizer``, then id
    ``END``.  Returns a row per piece: id, start (the document's tokens before
    it), length, ids_crc32 (of its ids as little-endian unsigned 32-bit
    numbers), doc_tokens, sequence_id and offset; ``with_ids`` adds the ids.
    Every token lies in one piece.  Sequences are full but for the last few,
    whose lengths are powers of two; nothing is padded.

    A null text is empty and gives only the end token.  Null is a source of its
    own.  Repeated rows are packed each for itself.  Other columns play no
    part.  An empty table gives an empty result.
    """
    queue = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit(""))
    rows = documents.select(
        F.col(id_col).alias("doc_id"), queue.alias("queue"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, encoder, before = TaskContext.get().partitionId(), _encoder(tokenizer), {}
        end = np.array([END], "<u2").tobytes()
        for batch in batches:
            ids = [code + end for code in encoder.encode(list(batch["text"]))]
            starts = []
            for name, code in zip(batch["queue"], ids):
                starts.append(before.get(name, 0))
                before[name] = starts[-1] + len(code) // 2
            yield pd.DataFrame({"doc_id": batch["doc_id"], "queue": batch["queue"], "part": part, "begin": starts, "ids": ids})
        # The worker stays for later tasks, which need the memory for other work.
        encoder.forget()
        pa.default_memory_pool().release_unused()

    coded = settle(rows.mapInPandas(encode, f"doc_id {id_type}, queue string, part int, begin long, ids binary"))

    # A task numbers its own tokens; what other tasks have before it is added here.
    totals = coded.groupBy("queue", "part").agg(F.sum(F.octet_length("ids") / 2).cast("long").alias("n"))
    queues = Window.partitionBy("queue")
    earlier = queues.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "queue", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"), F.sum("n").over(queues).alias("total")
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, name, begin, total, ids in batch.itertuples(index=False):
                n = len(ids) // 2
                wide = np.frombuffer(ids, "<u2").astype("<u4").tobytes()
                for at, size in turns_of(begin, n, total):
                    low, high = max(at, begin), min(at + size, begin + n)
                    piece = wide[4 * (low - begin) : 4 * (high - begin)]
                    row = (doc, name, total, at, size, low - at, low - begin, high - low, zlib.crc32(piece), n)
                    out.append((*row, piece) if with_ids else row)
            yield pd.DataFrame(out, columns=names)

    schema = (
        f"doc_id {id_type}, queue string, total long, at long, size int, within int, start long, length long, "
        "ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids
    )
    names = [c.split()[0] for c in schema.split(", ")]
    placed = coded.join(beside(settle(offsets)), ["queue", "part"]).select(
        "doc_id", "queue", (F.col("begin") + F.col("earlier")).alias("begin"), "total", "ids"
    )
    pieces = settle(placed.mapInPandas(cut, schema))

    # Turns in falling size, each a power of two, never straddle a sequence.
    turns = pieces.where("within = 0").select(
        "queue", "at", "size", (-F.col("size")).alias("rank"), ((F.col("at") + F.col("size") / 2) / F.col("total")).alias("time")
    )
    order = running_total(turns, [], ["rank", "time", "queue", "at"], "size", "place").select("queue", "at", "place")
    all_tokens = pieces.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    sequences = all_tokens // SEQUENCE
    rest = [1 << b for b in range(SEQUENCE.bit_length() - 2, -1, -1) if (all_tokens % SEQUENCE) >> b & 1]
    number, first = F.floor(F.col("place") / SEQUENCE), F.floor(F.col("place") / SEQUENCE) * SEQUENCE
    for i, begin in enumerate(accumulate(rest[:-1], initial=sequences * SEQUENCE) if rest else ()):
        here = F.col("place") >= begin
        number, first = F.when(here, sequences + i).otherwise(number), F.when(here, begin).otherwise(first)
    return pieces.join(order, ["queue", "at"]).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        number.cast("long").alias("sequence_id"),
        (F.col("place") - first + F.col("within")).cast("long").alias("offset"),
        *(["ids"] if with_ids else []),
    )
