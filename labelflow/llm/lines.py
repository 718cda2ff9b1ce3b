"""Remove lines that repeat, exactly or nearly, across a corpus.

A line is normalised to its lower-case words.  Long words are rare, so five of them, chosen
by their hashes, stand for each distinct line, and every pair of them is a key.  Two lines of
fewer than 20 words with at most a fifth of them edited always share a key, longer ones nearly
always, and unlike lines seldom do.  Lines with a common key are
compared by edit similarity, unless they are already in one group, and one occurrence of each
connected group of lines stays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.llm.components import connected_components
from labelflow.llm.words import mix, sized_words, slices
from labelflow.session import cut_lineage, release, row_key

LEAST_WORDS = 5
PERCENT = 80
CHOSEN_WORDS = 5
# Words from this length on are equally likely to be chosen; shorter ones follow by length.
LONG_WORD = 8
# Lines of a key that are paired by a join; those of larger keys are compared in blocks.
FEW_LINES = 32
BLOCK = 1024
# Words of other lines that one line is compared with at a time.
SOME_WORDS = 1 << 20
_WORDS = [f"word_{k}" for k in range(CHOSEN_WORDS)]
_PUNCTUATION = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)


def _chosen_words(words: np.ndarray, sizes: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """For each line its ``CHOSEN_WORDS`` first distinct words, long ones first, then by hash: a
    row for each place.  Lines with fewer repeat their first."""
    order = np.minimum(sizes, LONG_WORD).astype(np.uint64) << np.uint64(60) | words >> np.uint64(4)
    line, out = np.repeat(np.arange(len(start)), count), []
    for _ in range(CHOSEN_WORDS):
        out.append(np.maximum.reduceat(order, start))
        order[order == out[-1][line]] = 0
    return np.stack([np.where(x == 0, out[0], x) for x in out])


def _word_codes(words: np.ndarray, start: np.ndarray) -> pa.StringArray:
    """Each line as a string with one character for each word, so that Spark's edit
    distance counts words.  Two words share a character once in 1,920 times."""
    code = (words % np.uint64(1920)).astype(np.uint16) + 0x80
    data = np.stack((0xC0 | code >> 6, 0x80 | code & 0x3F), 1).astype(np.uint8)  # UTF-8 of two bytes
    offsets = np.append(2 * start, 2 * len(words)).astype(np.int32)
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))


def line_keys(lines: list[bytes], least_words: int = LEAST_WORDS) -> tuple:
    """Numbers of the lines with enough words, with their hash, word parities, chosen
    words and word codes.

    The parities are 64 bits, each flipped by the words that fall on it.  One edit flips
    at most two, so lines that differ in more bits than that need no comparison."""
    words, sizes, at = sized_words([x.translate(_PUNCTUATION) for x in lines])
    held = np.flatnonzero(np.diff(at) >= least_words)
    if not len(held):
        return held, *(np.empty(0, np.uint64),) * 2, np.empty((CHOSEN_WORDS, 0), np.uint64), pa.array([], pa.string())
    count = np.diff(at)[held]
    start = np.cumsum(count) - count
    place = np.arange(count.sum()) - np.repeat(start, count)
    words, sizes = (x[np.repeat(at[held], count) + place] for x in (words, sizes))
    line = mix(np.add.reduceat(mix(words + place.astype(np.uint64)), start))
    parity = np.bitwise_xor.reduceat(np.uint64(1) << (words >> np.uint64(58)), start)
    return held, line, parity, _chosen_words(words, sizes, start, count), _word_codes(words, start)


def _occurrences(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary()).to_pylist()
            for a, b in slices(texts):
                lines = [(t or b"").split(b"\n") for t in texts[a:b]]
                first = np.cumsum([0] + [len(x) for x in lines])
                held, line, parity, chosen, codes = line_keys([x for part in lines for x in part])
                row = np.searchsorted(first, held, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).take(pa.array(row + a)) for c in (0, 2)], pa.array((held - first[row]).astype(np.int32)),
                     *[pa.array(x.view(np.int64)) for x in (line, parity, *chosen)], codes],
                    ["id", "row", "at", "line", "parity", *_WORDS, "codes"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col, row_key(id_col, text_col)).mapInArrow(read, f"id {kind}, row long, at int, line long, parity long, {' long, '.join(_WORDS)} long, codes string")


def _confirmed(pairs: DataFrame, codes: DataFrame, percent: int) -> DataFrame:
    """Pairs of lines whose edit distance is at most ``100 - percent`` percent of the longer."""
    side = lambda x: codes.select(F.col("line").alias(x), F.col("codes").alias(f"c_{x}"))
    longer, shorter = F.greatest(F.length("c_a"), F.length("c_b")), F.least(F.length("c_a"), F.length("c_b"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("most", F.floor(longer * (100 - percent) / 100).cast("int"))
    return both.where(longer - shorter <= F.col("most")).where("levenshtein(c_a, c_b, most) >= 0").select("a", "b")


def _near(pairs: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of lines whose lengths and parities allow them to be similar."""
    most = F.floor(F.greatest("n", "n_2") * (100 - percent) / 100)
    near = pairs.where(
        (F.col("group") != F.col("group_2")) & (F.abs(F.col("n") - F.col("n_2")) <= most)
        & (F.bit_count(F.col("parity").bitwiseXOR(F.col("parity_2"))) <= 2 * most)
    )
    return near.select(F.least("line", "line_2").alias("a"), F.greatest("line", "line_2").alias("b")).distinct()


def _word_bits(words: np.ndarray, size: np.ndarray) -> np.ndarray:
    """For each line 512 bits, each flipped by the words that fall on it."""
    flips = np.bincount(np.repeat(np.arange(len(size)), size) * 512 + words % 512, minlength=512 * len(size)) & 1
    return np.packbits(flips.astype(bool).reshape(-1, 512), axis=1).view(np.uint64)


def _edit_distances(words: np.ndarray, others: np.ndarray, start: np.ndarray, size: np.ndarray, most: int) -> np.ndarray:
    """The edit distance of one line to each of the others, which begin at ``start`` in ``others``
    and differ from it by at most ``most`` words in length.  Distances over ``most`` may come out larger."""
    n, never = len(words), 1 << 20
    at = np.arange(-most, n + most)[:, None]
    texts = np.where((at >= 0) & (at < size), others[np.clip(start + at, 0, len(others) - 1)], -1)
    # Row x is the distance to the first i + x - most words of the other line, less x.
    row = np.full((2 * most + 2, len(size)), never, np.int32)
    row[most:-1] = -most
    for i, word in enumerate(words):
        np.minimum(row[:-1] + (texts[i : i + 2 * most + 1] != word), row[1:] + 2, out=row[:-1])
        np.minimum.accumulate(row[:-1], 0, out=row[:-1])
    end = size - n + most
    return row[end, np.arange(len(size))] + end


def _links_in_blocks(placed: DataFrame, codes: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar lines with a common key that are in different groups.

    The lines of a key are dealt into blocks and each task compares two blocks, so a common
    key takes more tasks, not larger ones.  Groups that a link joins count as one from then on,
    so fewer links leave a task than it has lines, however many pairs are similar.  Lines with
    several common keys are compared under the smallest only."""
    blocks = placed.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    mine, other = F.pmod(F.xxhash64("line"), F.col("blocks")).cast("int"), F.col("other")
    texts = placed.groupBy("line").agg(F.collect_list("key").alias("keys")).join(codes, "line")
    texts = texts.join(placed.select("key", "line", "group"), "line").withColumn("smaller", F.filter("keys", lambda x: x < F.col("key")))
    dealt = texts.drop("keys").join(blocks, "key").withColumn("mine", mine)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumn("low", F.least("mine", other)).withColumn("high", F.greatest("mine", other))

    def compare(table: pa.Table) -> pa.Table:
        line, group, mine, low, high = (table.column(c).to_numpy() for c in ("line", "group", "mine", "low", "high"))
        texts, group, found = table.column("codes").to_pylist(), group.copy(), []
        smaller, key = table.column("smaller").to_pylist(), table.column("key")[0].as_py()
        widest = max(map(len, smaller))
        keys = np.array([x + [key] * (widest - len(x)) for x in smaller], np.int64)
        n = np.array([len(x) for x in texts])
        words, start = np.frombuffer("".join(texts).encode("utf-16-le"), np.uint16).astype(np.int32), np.cumsum(n) - n
        bits = _word_bits(words, n)
        for k in np.flatnonzero(mine == low[0]):
            rest = (group != group[k]) & ((mine == high[0]) if low[0] != high[0] else (line > line[k]))
            most = np.maximum(n, n[k]) * (100 - percent) // 100
            at = np.flatnonzero(rest & (np.abs(n - n[k]) <= most))
            at = at[np.bitwise_count(bits[at] ^ bits[k]).sum(1) <= 2 * most[at]]
            if len(at) and smaller[k]:
                at = at[~np.isin(keys[at], smaller[k]).any(1)]
            if len(at):
                this, longest, some = words[start[k] : start[k] + n[k]], int(most[at].max()), max(SOME_WORDS // int(n[k]), 1)
                parts = [at[i : i + some] for i in range(0, len(at), some)]
                at = at[np.concatenate([_edit_distances(this, words, start[x], n[x], longest) for x in parts]) <= most[at]]
                joined, first = np.unique(group[at], return_index=True)
                found += [(line[k], line[j]) for j in at[first]]
                group[np.isin(group, joined)] = group[k]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    # A few small rows can take long to compare, so they are not gathered into fewer tasks by size.
    tasks = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(tasks, "key", "low", "high").groupBy("key", "low", "high").applyInArrow(compare, "a long, b long")


def _groups(shared: DataFrame, codes: DataFrame, percent: int) -> DataFrame:
    """``item`` and ``component`` of all lines that are similar to another one with a
    common key.  ``shared`` has ``key``, ``line``, ``parity`` and ``n``, its words.

    At first the lines of a key are compared with two of them only, which is every pair of
    up to three lines.  While that links many lines it is done again with two others, as it
    joins large groups of near copies in a few steps.  Then all pairs that are still in
    different groups are compared."""
    groups = shared.sparkSession.createDataFrame([], "item long, component long")
    salt, last = 0, False
    while True:
        placed = shared.join(groups.withColumnRenamed("item", "line"), "line", "left")
        placed = placed.select("key", "line", "parity", "n", F.coalesce("component", "line").alias("group"))
        open_keys = placed.groupBy("key").agg(F.min("group").alias("x"), F.max("group").alias("y"), F.count("*").alias("lines"))
        open_keys = open_keys.where("x < y" if not salt else "x < y and lines > 3").select("key", "lines")
        placed = cut_lineage(placed.join(open_keys, "key"), "apart")
        rows = placed.count()
        if not rows:
            release(placed)
            return groups
        if last:
            few = placed.where(F.col("lines") <= FEW_LINES)
            near = few.join(few.select("key", *[F.col(c).alias(f"{c}_2") for c in ("line", "parity", "n", "group")]), "key")
            near = _near(near, percent)
            more = _links_in_blocks(placed.where(F.col("lines") > FEW_LINES), codes, percent)
        else:
            one = F.struct(F.xxhash64("line", "key", F.lit(salt)).alias("order"), "line", "parity", "n", "group")
            ends = placed.groupBy("key").agg(F.min(one).alias("low"), F.max(one).alias("high"))
            ends = ends.select("key", F.explode(F.array("low", "high")).alias("e"))
            near = _near(placed.join(ends.select("key", *[F.col(f"e.{c}").alias(f"{c}_2") for c in ("line", "parity", "n", "group")]), "key"), percent)
        near = cut_lineage(near, "pairs")
        links = _confirmed(near, codes, percent)
        links = cut_lineage(links.union(more) if last else links, "links")
        found = links.count()
        if found:
            groups = connected_components(groups.toDF("a", "b").union(links))
        for step in (placed, near):
            release(step)
        if last:
            return groups
        salt, last = salt + 1, 10 * found < rows


def repeated_lines(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``row`` (the row's key) and ``at``, the line's number in its text from 0, of
    every occurrence but the first of each group of equal or similar lines."""
    seen = cut_lineage(_occurrences(docs, id_col, text_col), "occurrences")
    alike = [F.any_value(c).alias(c) for c in ("parity", *_WORDS)]
    lines = seen.withColumn("n", F.length("codes")).groupBy("line").agg(
        F.min(F.struct("id", "row", "at")).alias("first"), F.count("*").alias("copies"), F.any_value("n").alias("n"), *alike
    )
    lines = cut_lineage(lines, "lines")
    pairs = F.array_distinct(F.array(*[F.xxhash64(*pair) for pair in combinations(_WORDS, 2)]))
    keyed = lines.select("line", "parity", "n", F.explode(pairs).alias("key"))
    several = cut_lineage(keyed.groupBy("key").count().where("count > 1").select("key"), "keys")
    shared = cut_lineage(keyed.join(several, "key", "left_semi"), "shared")
    wanted = shared.select("line").distinct()
    codes = cut_lineage(seen.select("line", "codes").join(wanted, "line", "left_semi").dropDuplicates(["line"]), "codes")
    groups = _groups(shared, codes, percent)

    grouped = lines.join(groups.withColumnRenamed("item", "line"), "line", "left").where("copies > 1 or component is not null")
    grouped = grouped.select("line", "first", F.coalesce("component", "line").alias("group"))
    kept = grouped.groupBy("group").agg(F.min("first").alias("kept"))
    kept = grouped.join(kept, "group").select("line", "kept")
    here = F.struct("id", "row", "at")
    gone = seen.select("id", "row", "at", "line").join(kept, "line").where(~here.eqNullSafe(F.col("kept"))).select("id", "row", "at")
    gone = cut_lineage(gone, "gone")
    for step in (seen, lines, several, shared, codes):
        release(step)
    return gone


def remove_repeated_lines(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows, all columns, with repeated lines cut from the text, and
    ``n_removed_lines``.

    Lines of fewer than five words stay.  The occurrence with the smallest id, then the
    earliest, is the one that stays.  Rows with the same id and
    text count as one document; others with a null or repeated id do not.
    Null texts stay null.
    """
    gone = repeated_lines(docs, percent, id_col, text_col).groupBy(F.col("id").alias("_id"), F.col("row").alias("_row")).agg(F.collect_set("at").alias("_gone"))
    joined = docs.join(gone, (row_key(id_col, text_col) == F.col("_row")) & F.col(id_col).eqNullSafe(F.col("_id")), "left")
    stay = F.filter(F.split(text_col, "\n"), lambda x, i: ~F.array_contains("_gone", i))
    text = F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(F.array_join(stay, "\n"))
    removed = F.coalesce(F.size("_gone"), F.lit(0)).alias("n_removed_lines")
    return joined.select(*[text.alias(c) if c == text_col else F.col(c) for c in docs.columns], F.greatest(removed, F.lit(0)).alias("n_removed_lines"))
