"""Suffix-array dedup: removal of passages that already occur earlier in the corpus.

A byte goes when a string of ``length`` bytes that covers it also starts earlier, in a document with
a smaller id or before in the same one. Equal strings are brought together by content: of all
48-byte runs inside a string, the one with the smallest hash is its anchor, so equal strings have
equal anchors. Neighbouring strings with one anchor travel as one piece, and only if the anchor occurs
more than once in the corpus.

Equal pieces are merged before they are shuffled, which keeps the earliest; an anchor whose pieces are all
equal travels without text. The different pieces of an anchor are sorted by the difference-cover algorithm: triples of symbols at two of three positions are sorted and
named, the names are sorted recursively, and the remaining suffixes are merged in. Equal strings are
then neighbours in the suffix array. Only the earliest place of each string is sent back to its
document, which removes every other string with a repeated anchor; so copies are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes of an anchor (three times a power of two) and of the shortest passage to remove.
ANCHOR = 48
LENGTH = 100
# Symbols that are sorted together, if no single anchor has more, and bytes of text per sorting task.
SORT_SYMBOLS = 1_000_000
TASK_BYTES = 3_000_000
# An anchor that occurs more often is busy: its pieces are dealt to all tasks, and strings merged after.
BUSY = 20_000
# Places in the table of anchors: 48 MB with three bits each, whatever the size of the corpus.
TABLE_BITS = 1 << 27
BLOCK_BITS = 1 << 18
# Pieces that a task merges before it hands them on.
MERGED_PIECES = 100_000


def _keys(*columns: np.ndarray) -> np.ndarray:
    """Integers in the order of the rows of non-negative ``columns``, equal only for equal rows."""
    key, top = columns[0].astype(np.int64), int(columns[0].max(initial=0)) + 1
    for column in columns[1:]:
        base = int(column.max(initial=0)) + 1
        if top * base >= 1 << 63:
            names, key = np.unique(key, return_inverse=True)
            top = len(names)
        key, top = key * base + column, top * base
    return key


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``symbols`` (integers from 1 on) in sorted order."""
    n = len(symbols)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    s = np.concatenate([symbols, [0, 0, 0]]).astype(np.int64)
    # one place beyond the end when n % 3 == 1, so that the two halves of the sample stay apart
    first, second = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([first, second])
    names, name = np.unique(_keys(s[sample], s[sample + 1], s[np.minimum(sample + 2, n + 2)]), return_inverse=True)
    order = suffix_array(name + 1) if len(names) < len(sample) else np.argsort(name)
    sample = sample[order]
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    rank[n:] = 0
    sample = sample[sample < n]
    ones, twos = sample[sample % 3 == 1], sample[sample % 3 == 2]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(_keys(s[rest], rank[rest + 1]))]
    # suffixes at 0 mod 3 compare with the first half by one symbol and a rank, with the second by two
    both = np.concatenate([rest, ones])
    key = _keys(s[both], rank[both + 1])
    before = np.searchsorted(key[len(rest):], key[:len(rest)])
    both = np.concatenate([rest, twos])
    key = _keys(s[both], s[both + 1], rank[both + 2])
    before += np.searchsorted(key[len(rest):], key[:len(rest)])
    out = np.empty(n, np.int64)
    place = before + np.arange(len(rest))
    out[place] = rest
    others = np.ones(n, bool)
    others[place] = False
    out[others] = sample
    return out


def _runs(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first start and end of the starts of each run of strings with one anchor."""
    if len(text) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    raw = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    with np.errstate(over="ignore"):
        h, p, size = raw, np.uint64(0x9E3779B97F4A7C15), 1
        while size < ANCHOR // 3:
            h, p, size = h[:-size] * p + h[size:], p * p, 2 * size
        h = (h[:-2 * size] * p + h[size:-size]) * p + h[2 * size:]
        h = (h ^ h >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    # smallest upper half of a hash in each window, the first of equals; the lower half holds the position
    half = np.uint64(32)
    low, width, size = h >> half << half | np.arange(len(h), dtype=np.uint64), length - ANCHOR + 1, 1
    while 2 * size <= width:
        low, size = np.minimum(low[:-size], low[size:]), 2 * size
    if size < width:
        low = np.minimum(low[:size - width], low[width - size:])
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begins = np.flatnonzero(np.diff(anchor, prepend=-1))
    return h[anchor[begins]].view(np.int64), begins, np.append(begins[1:], len(anchor))


def _anchor_table(known: DataFrame, length: int) -> np.ndarray:
    """Three rows of bits: anchors that occur twice or more, those with different pieces, and busy ones.

    Other anchors may share a bit; their pieces are then compared for nothing, but none is missed.
    """
    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, digests = [np.zeros(0, np.int64)], []
            for text in batch["text"]:
                data = text.encode()
                found, begins, ends = _runs(data, length)
                keys.append(found)
                digests += [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(begins.tolist(), (ends + length - 1).tolist())]
            yield pd.DataFrame({"anchor": np.concatenate(keys), "piece": np.array(digests, np.uint64).view(np.int64)})

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros((3, BLOCK_BITS), bool)
        bits[:, block["bit"] % BLOCK_BITS] = [np.ones(len(block), bool), block["differ"], block["busy"]]
        return pd.DataFrame({"block": block["bit"].iloc[:1] // BLOCK_BITS, "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    blocks = known.select("text").mapInPandas(anchors, "anchor long, piece long") \
        .groupBy("anchor").agg(F.count("*").alias("n"), F.min("piece").alias("low"), F.max("piece").alias("high")) \
        .where(F.col("n") > 1).groupBy(F.col("anchor").bitwiseAND(F.lit(TABLE_BITS - 1)).alias("bit")) \
        .agg(F.max(F.col("low") != F.col("high")).alias("differ"), F.max(F.col("n") > BUSY).alias("busy")) \
        .groupBy(F.floor(F.col("bit") / BLOCK_BITS)).applyInPandas(lambda b: pack(b[["bit", "differ", "busy"]]), "block long, bits binary")
    table = np.zeros((3, TABLE_BITS // BLOCK_BITS, BLOCK_BITS // 8), np.uint8)
    for row in blocks.collect():
        table[:, row["block"]] = np.frombuffer(row["bits"], np.uint8).reshape(3, -1)
    return table.reshape(3, -1)


def _holds(bits: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    at = anchors & (TABLE_BITS - 1)
    return (bits[at >> 3] >> (at & 7) & 1).astype(bool)


def _first_strings(rows: pd.DataFrame, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, and first and last offset, of runs of strings whose earliest place is in that row's piece."""
    pieces = rows["piece"].tolist()
    text = np.frombuffer(b"\0".join(pieces) + b"\0" * 8, np.uint8)
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes + 1) - sizes - 1
    symbols = text[:-7].astype(np.int64) + 2
    symbols[begins + sizes] = 1
    piece = np.repeat(np.arange(len(pieces)), sizes + 1)
    offset = np.arange(len(symbols)) - begins[piece]
    order = suffix_array(symbols)
    order = order[(offset <= sizes[piece] - length)[order]]
    # eight bytes at every position, so that neighbours are compared in few steps
    eight = text.astype(np.uint64)
    for size in (1, 2, 4):
        eight = eight[:-size] << np.uint64(8 * size) | eight[size:]
    same = np.ones(len(order) - 1, bool)
    for k in [*range(0, length - 8, 8), length - 8]:
        word = eight[order + k]
        same &= word[:-1] == word[1:]
    kind = np.append(0, np.cumsum(~same))
    at = rows["start"].to_numpy()[piece[order]] + offset[order]
    ranked = np.lexsort((at, rows["doc_id"].to_numpy()[piece[order]], kind))
    hit = np.sort(order[ranked[np.append(True, np.diff(kind[ranked]) > 0)]])
    gap = np.flatnonzero(np.diff(hit) != 1)
    first, last = hit[np.append(0, gap + 1)], hit[np.append(gap, len(hit) - 1)]
    return piece[first], offset[first], offset[last]


def _find_firsts(group: pd.DataFrame, length: int) -> pd.DataFrame:
    """``doc_id, start, end, string``: starts of strings that don't occur earlier among the pieces of ``group``.

    Strings of busy anchors come one by one with their bytes, as other tasks may have them as well.
    """
    group = group.sort_values(["doc_id", "start"]).drop_duplicates(["anchor", "piece"]) \
        .sort_values(["busy", "anchor"], ignore_index=True)
    alone = group.piece.isna() | ~group.anchor.duplicated(keep=False) & ~group.busy
    out = [group.loc[alone, ["doc_id", "start", "end"]].assign(string=None)]
    group = group[~alone].reset_index(drop=True)
    # whole anchors are sorted together until there are enough symbols; busy pieces may be parted anywhere
    total = group.piece.map(len).astype("int64").cumsum() // SORT_SYMBOLS
    lot = total.where(group.busy, total.groupby(group.anchor).transform("min")) * 2 + group.busy
    for _, rows in group.groupby(lot):
        row, first, last = _first_strings(rows, length)
        docs, starts = rows["doc_id"].to_numpy()[row], rows["start"].to_numpy()[row]
        if not rows["busy"].iloc[0]:
            out.append(pd.DataFrame({"doc_id": docs, "start": starts + first, "end": starts + last + 1, "string": None}))
            continue
        pieces = rows["piece"].tolist()
        single = [(d, s + i, s + i + 1, pieces[r][i:i + length])
                  for r, d, s, a, b in zip(row.tolist(), docs.tolist(), starts.tolist(), first.tolist(), last.tolist())
                  for i in range(a, b + 1)]
        out.append(pd.DataFrame(single, columns=["doc_id", "start", "end", "string"]))
    return pd.concat([o for o in out if len(o)] or out[:1])[["doc_id", "start", "end", "string"]]


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for each row of ``docs``.

    ``kept`` holds the remaining UTF-8 bytes and ``n_spans`` the number of runs removed. All strings
    are judged on the input. A NULL text is empty. ``length`` is at least 48. ``doc_id`` must be
    unique; rows without one stay whole and are not compared.
    """
    if length < ANCHOR:
        raise ValueError(f"length must be at least {ANCHOR}")
    known = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text")
    table = docs.sparkSession.sparkContext.broadcast(_anchor_table(known, length))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        repeated, differ, busy = table.value
        columns = ["doc_id", "start", "end", "anchor", "busy", "piece"]
        merged: dict[bytes | int, tuple] = {}
        for batch in batches:
            for doc, text in zip(batch["doc_id"].tolist(), batch["text"]):
                data = text.encode()
                keys, begins, ends = _runs(data, length)
                seen = _holds(repeated, keys)
                keys = keys[seen]
                for key, a, b, several, often in zip(keys.tolist(), begins[seen].tolist(), ends[seen].tolist(),
                                                     _holds(differ, keys).tolist(), _holds(busy, keys).tolist()):
                    piece = data[a:b + length - 1] if several else None
                    old = merged.get(piece or key)
                    if old is None or (doc, a) < old[:2]:
                        merged[piece or key] = (doc, a, b, key, often, piece)
                if len(merged) >= MERGED_PIECES:
                    yield pd.DataFrame(list(merged.values()), columns=columns)
                    merged = {}
        yield pd.DataFrame(list(merged.values()), columns=columns)

    total = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(1, -(-total // TASK_BYTES))
    task = F.when(F.col("busy") & F.col("piece").isNotNull(), F.xxhash64("piece")).otherwise(F.col("anchor"))
    firsts = known.mapInPandas(cut, "doc_id long, start long, end long, anchor long, busy boolean, piece binary") \
        .groupBy(F.pmod(task, F.lit(tasks)).alias("task")) \
        .applyInPandas(lambda g: _find_firsts(g[["doc_id", "start", "end", "anchor", "busy", "piece"]], length),
                       "doc_id long, start long, end long, string binary")
    # strings of busy anchors are merged by their bytes; all other rows are alone in their group
    own = [F.when(F.col("string").isNull(), F.col(c)).alias(f"_{c}") for c in ("doc_id", "start")]
    firsts = firsts.groupBy("string", *own).agg(F.min(F.struct("doc_id", "start", "end")).alias("run")) \
        .groupBy(F.col("run.doc_id").alias("_doc")).agg(F.collect_list(F.struct("run.start", "run.end")).alias("firsts"))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def without(texts: pd.Series, compared: pd.Series, firsts_: pd.Series) -> pd.DataFrame:
        out = []
        for text, known_, runs in zip(texts, compared, firsts_):
            data = (text or "").encode()
            keys, begins, ends = _runs(data if known_ else b"", length)
            again = np.repeat(_holds(table.value[0], keys), ends - begins)
            for run in [] if runs is None else runs:
                again[run["start"]:run["end"]] = False
            hits = np.flatnonzero(again)
            if not len(hits):
                out.append((0, 0, data))
                continue
            edge = np.zeros(len(data) + 1, np.int64)
            edge[hits] += 1
            edge[hits + length] -= 1
            gone = np.cumsum(edge[:-1]) > 0
            spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            out.append((int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])

    joined = docs.select("doc_id", "text").join(firsts, F.col("doc_id") == F.col("_doc"), "left")
    return joined.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                         without(F.col("text"), F.col("doc_id").isNotNull(), F.col("firsts")).alias("r")) \
        .select("doc_id", "n_bytes", "r.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of every document repeat earlier text, and a digest of the rest."""
    out = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
