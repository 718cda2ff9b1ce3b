"""Pack token sequences into training sequences of fixed length.

Only the histogram of piece lengths matters for a packing, and it has at most as many
entries as a sequence has tokens.  So the plan is made from the histogram: repeat
counts of patterns of two or three pieces that fill a sequence exactly are fitted to
it by non-negative least squares and rounded, and what remains is packed best fit
first.  Each task numbers the pieces of each length as it makes them, and with the counts
of the tasks before it that number gives a piece its place.  So tokens are written once and
move once, to their sequences.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelflow.llm.words import size_slices
from labelflow.session import cut_lineage

SEQUENCE_TOKENS = 2048
END_ID = 0
KNOWN_WORDS = 250_000
# Up to so many tasks their counts, one for each length, are broadcast: at most 130 MB.
BROADCAST_TASKS = 4_000
# Pieces that are joined at a time.
SOME_PIECES = 512
# No apostrophe, as tokenizers take endings such as 's as words.
_PUNCTUATION = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# At the end of a word: ASCII, or the small letters from U+00E0 to U+00FF.
_LETTER_OR_DIGIT = re.compile(rb"(?:[a-z0-9]|\xc3[\xa0-\xb6\xb8-\xbf])\Z")


class WordEncoder:
    """Encodes texts with a tokenizer that ignores case and never joins text across white
    space, nor a letter or digit with the punctuation after it, and that takes a run of
    letters from a to z as one word.  So each distinct word is encoded once, without its
    punctuation, and its ids are kept as little-endian bytes: two for each id if all ids of
    the tokenizer fit, else four.  Texts that hold one of the tokenizer's special tokens are
    encoded as a whole."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        ids = self.tokenizer.get_vocab()
        self.id_type = "<u2" if max(ids.values()) < 1 << 16 else "<u4"
        self.last = np.zeros(max(ids.values()) + 1, bool)
        self.last[[i for token, i in ids.items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {b"": b""}

    def _bytes(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.id_type == '<u2' else 'I'}", *ids)

    def _encode_letters(self, words: list[bytes]) -> bool:
        """Encode words of letters as one text, and part them after each last token of a word.
        If that gives another number of words, nothing is learnt."""
        encoded = self.tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)[0]
        ids = np.array(encoded.ids, self.id_type)
        ends = ((np.flatnonzero(self.last[ids]) + 1) * ids.itemsize).tolist()
        if len(ends) == len(words):
            data = ids.tobytes()
            self.known.update((w, data[a:b]) for w, a, b in zip(words, [0, *ends], ends, strict=False))
        return len(ends) == len(words)

    def _learn(self, words: list[bytes]) -> None:
        known, closed, new = self.known, [], set()
        for word in words:
            head = word.rstrip(_PUNCTUATION)
            if len(head) < len(word) and _LETTER_OR_DIGIT.search(head):
                tail = word[len(head) :]
                closed.append((word, head, tail))
                new.update((head, tail))
            else:
                new.add(word)
        letters, rest = [], []
        for word in new.difference(known):
            if word.isalpha():
                known[word] = self._bytes([t.id for t in self.model.tokenize(word.decode())])
            else:
                (letters if word.decode().isalpha() else rest).append(word)
        if letters and not self._encode_letters(letters):
            rest += letters
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False)
        known.update((w, self._bytes(e.ids)) for w, e in zip(rest, encoded, strict=True))
        known.update((word, known[head] + known[tail]) for word, head, tail in closed)

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """The ids of each text."""
        lower = pc.ascii_lower(texts.fill_null(""))
        whole = np.zeros(len(texts), bool)
        for token in self.special:
            whole |= pc.match_substring(lower, token).to_numpy(zero_copy_only=False)
        lists = pc.ascii_split_whitespace(pc.if_else(pa.array(whole), "", lower))
        words = lists.values.dictionary_encode()
        distinct = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > KNOWN_WORDS:
            self.known = {b"": b""}
        self._learn([w for w in distinct if w not in self.known])
        ids = pa.array([self.known[w] for w in distinct], pa.large_binary())
        sizes = pc.binary_length(ids).to_numpy()[words.indices.to_numpy()]
        ends = np.append(0, np.cumsum(sizes))[lists.offsets.to_numpy()].tolist()
        data = memoryview(ids.take(words.indices).buffers()[2] or b"")
        out = [bytes(data[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        for i in np.flatnonzero(whole):
            out[i] = self._bytes(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids)
        return out

    def ids(self, text: str | None) -> bytes:
        """The ids of one text, as little-endian numbers of four bytes."""
        return np.frombuffer(self.encode(pa.array([text], pa.string()))[0], self.id_type).astype("<u4").tobytes()


def token_pieces(
    docs: DataFrame, tokenizer_file: str, most: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pieces of at most ``most`` tokens: each text's ids, then id 0, in
    ``ids``, as little-endian numbers of two or four bytes.  A null text counts as empty and
    gives one piece of one token.  ``task`` is
    the task that made the piece, and ``nth`` its number there, from 0, among those of its length."""
    schema = docs.select(id_col).schema.simpleString()[7:-1] + ", piece int, start long, length long, ids_crc32 long, task long, nth long, ids binary"

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)
        task, made = TaskContext.get().partitionId(), [0] * (most + 1)
        size = np.dtype(encoder.id_type).itemsize
        end = np.array([END_ID], encoder.id_type).tobytes()
        for batch in batches:
            sizes = pc.binary_length(batch.column(1)).fill_null(0).to_pylist()
            for a, b in size_slices(sizes):
                out, parts = [], []
                for row, ids in enumerate(encoder.encode(batch.column(1)[a:b]), a):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), size * most)):
                        part = ids[at : at + size * most]
                        length = len(part) // size
                        crc = zlib.crc32(np.frombuffer(part, encoder.id_type).astype("<u4"))
                        out.append((row, piece, at // size, length, crc, task, made[length]))
                        made[length] += 1
                        parts.append(part)
                rows, piece, *numbers = np.array(out, np.int64).reshape(-1, 7).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(piece.astype(np.int32)), *map(pa.array, numbers), pa.array(parts, pa.binary())],
                    [id_col, "piece", "start", "length", "ids_crc32", "task", "nth", "ids"],
                )
        # The process stays for later tasks, which need the memory.
        pa.default_memory_pool().release_unused()

    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def _exact_patterns(counts: np.ndarray) -> np.ndarray:
    """All patterns of two or three present lengths that fill a sequence; rows of
    three lengths in falling order, the last 0 for a pair."""
    most, out = len(counts) - 1, [np.empty((0, 3), np.int32)]
    present = np.flatnonzero(counts).astype(np.int32)
    b = np.append(np.int32(0), present)
    # One first length at a time, as a table of all pairs of lengths takes over 100 MB.
    for a in present:
        c = most - a - b
        held = (a >= c) & (c >= b) & (c > 0)
        held[held] = counts[c[held]] > 0
        out.append(np.stack([np.full(held.sum(), a, np.int32), c[held], b[held]], 1))
    return np.concatenate(out)


def _fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Non-negative least squares by multiplicative updates: repeats x of the patterns
    whose pieces come closest to ``counts``."""
    wanted = counts.astype(float)
    wanted[0] = 0
    gather = lambda v: v[patterns].sum(1)
    x = np.ones(len(patterns))
    target = gather(wanted)
    for _ in range(steps):
        made = sum(np.bincount(patterns[:, k], x, len(counts)) for k in range(3))
        made[0] = 0
        x *= target / np.maximum(gather(made), 1e-12)
    return x


def packing_plan(counts: np.ndarray) -> list[tuple[int, list[tuple[int, int]]]]:
    """``(repeats, [(length, pieces), ...])`` entries that use every piece once.

    ``counts[n]`` is the number of pieces of n tokens, n from 1 to the length of a
    sequence.  Time and plan size depend on that length, not on the pieces.
    """
    most = len(counts) - 1
    left = np.array(counts, np.int64)
    full = [(int(left[most]), [(most, 1)])] if left[most] else []
    left[most] = 0
    patterns = _exact_patterns(left)
    repeats = _fit_repeats(patterns, left) if len(patterns) else np.empty(0)
    order = np.argsort(-repeats, kind="stable")
    # Rounding up fills more sequences exactly; rounding down leaves more choice for the
    # rest.  Which is better depends on the histogram.
    plans = [_rounded_plan(patterns[order], way(repeats[order]), left.copy()) for way in (np.ceil, np.floor)]
    return full + min(plans, key=lambda plan: sum(r for r, _ in plan))


def _rounded_plan(patterns: np.ndarray, repeats: np.ndarray, left: np.ndarray) -> list[tuple[int, list[tuple[int, int]]]]:
    """Take patterns, the most frequent first, up to their repeats while pieces last, then pack the rest."""
    most, plan = len(left) - 1, []
    for k in range(np.count_nonzero(repeats)):
        use: dict[int, int] = {}
        for n in patterns[k].tolist():
            if n:
                use[n] = use.get(n, 0) + 1
        r = min(int(repeats[k]), *(int(left[n]) // m for n, m in use.items()))
        if r > 0:
            plan.append((r, list(use.items())))
            for n, m in use.items():
                left[n] -= r * m
    # Best fit: the longest pieces first, each into the fullest sequence with room.
    spaces: list[list[tuple[int, list[tuple[int, int]]]]] = [[] for _ in range(most + 1)]
    for n in range(most, 0, -1):
        todo, space = int(left[n]), n
        while todo:
            while space < most and not spaces[space]:
                space += 1
            opened, held = spaces[space].pop() if spaces[space] else (todo, [])
            each = min(space // n, todo)
            used = min(opened, todo // each)
            spaces[space - each * n].append((used, [*held, (n, each)]))
            if held and used < opened:
                spaces[space].append((opened - used, held))
            todo -= used * each
            space = n
    return plan + [entry for group in spaces for entry in group]


def _segments(plan: list[tuple[int, list[tuple[int, int]]]], most: int) -> np.ndarray:
    """Rows (length, first number, sequence, offset, pieces per sequence), sorted."""
    out, sequence, used = [], 0, [0] * (most + 1)
    for repeats, held in plan:
        offset = 0
        for n, each in held:
            out.append((n, used[n], sequence, offset, each))
            used[n] += repeats * each
            offset += n * each
        sequence += repeats
    return np.array(sorted(out), np.int64).reshape(-1, 5)


def _numbered(pieces: DataFrame, counts: DataFrame) -> DataFrame:
    """``pieces`` with ``nth`` counted over all tasks.  ``counts`` has the ``pieces`` of each ``task`` and ``length``."""
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("task", "length", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("first"))
    # One row for each task, so that a piece finds its task by number and then its length in it.
    firsts = firsts.groupBy("task").agg(F.map_from_entries(F.collect_list(F.struct("length", "first"))).alias("firsts"))
    if counts.select("task").distinct().count() <= BROADCAST_TASKS:
        firsts = F.broadcast(firsts)
    return pieces.join(firsts, "task").withColumn("nth", F.col("nth") + F.col("firsts")[F.col("length")]).drop("task", "firsts")


def pack(pieces: DataFrame, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces of :func:`token_pieces`, which have a
    ``length`` of 1 to ``most``.  The driver sees one count for each length.  Repeated rows
    get places of their own; an empty table stays empty."""
    pieces = cut_lineage(pieces, "pieces")
    made = cut_lineage(pieces.groupBy("task", "length").agg(F.count("*").alias("pieces")), "counts")
    counts = np.zeros(most + 1, np.int64)
    for n, c in made.groupBy("length").agg(F.sum("pieces")).collect():
        counts[n] = c
    segments = pieces.sparkSession.sparkContext.broadcast(_segments(packing_plan(counts), most))

    @F.arrow_udf("long")
    def place(length: pa.Array, nth: pa.Array) -> pa.Array:
        table, length, nth = segments.value, length.to_numpy(), nth.to_numpy()
        at = table[np.searchsorted((table[:, 0] << 48) + table[:, 1], (length << 48) + nth, "right") - 1]
        q = nth - at[:, 1]
        return pa.array((at[:, 2] + q // at[:, 4]) * most + at[:, 3] + q % at[:, 4] * length)

    numbered = _numbered(pieces, made)
    # The plan begins with the pieces that fill a sequence, so they need no look-up.
    full = numbered.where(F.col("length") == most).withColumns({"sequence_id": F.col("nth"), "offset": F.lit(0).cast("long"), "full": F.lit(True)})
    rest = numbered.where(F.col("length") < most).withColumn("_place", place("length", "nth"))
    sequence = F.floor(F.col("_place") / most).cast("long")
    rest = rest.withColumns({"sequence_id": sequence, "offset": F.col("_place") % most, "full": F.lit(False)})
    return full.drop("nth").union(rest.drop("nth", "_place"))


def _starts(number: np.ndarray) -> np.ndarray:
    """Where a number differs from the one before it."""
    return np.flatnonzero(np.append(True, number[1:] != number[:-1]))


def sequences(packed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The training sequences of packed pieces: ``sequence_id``, ``tokens``, and ``pieces``
    with the document, number, start in the document, length and offset of each piece.
    Pieces that fill a sequence are not moved."""
    columns = ["offset", id_col, "piece", "start", "length"]
    rows = packed.select("sequence_id", *columns, "ids", "full")
    shared = rows.where(~F.col("full")).repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")
    held = F.struct(*columns)
    schema = packed.select("sequence_id", F.array(F.lit(0)).alias("tokens"), F.array(held).alias("pieces")).schema

    def joined(part: pa.RecordBatch) -> pa.RecordBatch:
        """Whole sequences, of which each row is a piece."""
        number = part.column("sequence_id").to_numpy()
        bounds = np.append(_starts(number), len(number))
        at = np.append(0, np.cumsum(part.column("length").to_numpy()))
        data = b"".join(part.column("ids").to_numpy(zero_copy_only=False))
        tokens = pa.array(np.frombuffer(data, "<u2" if len(data) == 2 * at[-1] else "<u4").astype(np.int32))
        pieces = pa.StructArray.from_arrays([part.column(c) for c in columns], columns)
        lists = [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), x) for ends, x in ((at[bounds], tokens), (bounds, pieces))]
        return pa.RecordBatch.from_arrays([pa.array(number[bounds[:-1]]), *lists], ["sequence_id", "tokens", "pieces"])

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            for k in range(0, batch.num_rows, SOME_PIECES):
                some = batch.slice(k, SOME_PIECES)
                some = pa.concat_batches([some] if rest is None else [rest, some])
                last = int(_starts(some.column("sequence_id").to_numpy())[-1])
                if last:
                    yield joined(some.slice(0, last))
                # The last sequence may go on in the next rows.
                rest = some.slice(last)
        if rest is not None:
            yield joined(rest)

    return rows.where("full").union(shared).drop("full").mapInArrow(join, schema)


def piece_checksums(made: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row for each piece of ``sequences``: where it is, and the CRC-32 of its tokens
    there, as little-endian 32-bit numbers."""
    columns = [id_col, "piece", "start", "length", "offset"]
    names = [id_col, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, pieces = batch.column("tokens"), batch.column("pieces")
            row = np.repeat(np.arange(len(pieces)), np.diff(pieces.offsets.to_numpy()))
            held = pa.RecordBatch.from_struct_array(pieces.flatten())
            start = tokens.offsets.to_numpy()[row] + held.column("offset").to_numpy()
            data = tokens.values.to_numpy().astype("<i4", copy=False)
            crc = [zlib.crc32(data[a:b]) for a, b in zip(start, start + held.column("length").to_numpy(), strict=True)]
            out = {c: held.column(c) for c in columns} | {"ids_crc32": pa.array(crc, pa.int64()), "sequence_id": batch.column("sequence_id").take(pa.array(row))}
            yield pa.RecordBatch.from_arrays([out[c] for c in names], names)

    piece = F.explode("pieces").alias("p")
    schema = made.select("sequence_id", piece).select("p.*", "sequence_id", F.lit(0).cast("long").alias("ids_crc32")).select(*names).schema
    return made.select("sequence_id", "tokens", "pieces").mapInArrow(check, schema)
