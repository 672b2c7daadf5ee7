"""A Katz backoff language model over words, trained and evaluated context by context.

A text is its lower-cased words and one end token.  The chance of a token is

* the discounted count of the pair (previous word, word), if training has it;
* else the backoff weight of the previous word times the word's own chance.

Counts up to five are discounted by Good-Turing, and the weight of each context
is exactly what makes its chances sum to one.  All words that training lacks
share the chance of one unknown word.

Every word and every pair counts, however rare, so the pairs are a stored table
that grows with the corpus.  It is cut into pieces by context, and each token to be
scored is sent to the piece of the word before it, which holds all that its chance
needs.  Contexts too frequent for one piece are spread over several, and their sums
travel with the tasks.  A task works through the pieces of a part one by one, so its
memory follows the piece, and it sums up each text over the whole part.  Pairs and tokens cross the shuffle as compressed columns,
where the most frequent words (``BOOK`` at most) are small numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import words as W
from revlens.llm.links import free_shuffles
from revlens.operators.tables import apart, materialize, publish
from revlens.session import new_output_path, prepare

BOOK = 1_000_000
#: Counts above this are not discounted.
DISCOUNTED = 5
#: What every word's count is raised by in the unigram estimates.
ADDED = 0.1
#: Training tokens in a piece of the model, and in a part; a small model has up to 16 smaller parts.
PIECE_TOKENS, PART_TOKENS = 1_000_000, 64_000_000

#: The end and the start of a text are words that no text can hold.
_END, _START = np.uint64(1), np.uint64(2)
#: Distinct words, and pairs or tokens, that a task gathers before it hands them on.
_FLUSH, _FLUSH_PAIRS = 1_000_000, 300_000
#: Rows of long columns, packed into one value for the piece they belong to.
_PACKED = "part int, piece int, size long, data binary"


class Book:
    """The most frequent words. Tasks write them as their ranks, and all other words as their fingerprints."""

    def __init__(self, keys: np.ndarray, n: np.ndarray, tokens: int):
        order = np.argsort(-n, kind="stable")
        keys, self.n = keys[order], n[order]
        self.parts = 1 + max(min(tokens // 1_000_000, 15), tokens // PART_TOKENS)
        self.pieces = self.parts * (1 + tokens // (self.parts * PIECE_TOKENS))
        self.ranks = np.argsort(keys).astype(np.int32)
        self.lookup = W.Lookup(keys[self.ranks])
        # With more pieces, more is gathered, so that packed rows do not get tiny.
        self.flush = max(_FLUSH_PAIRS, 250 * self.pieces)
        spread = 1 + self.n * self.pieces // tokens
        #: Among how many pieces each of the first words is spread.
        self.spread = np.minimum(spread[spread > 1], self.pieces).astype(np.uint64)
        self.end, self.start = self.codes(np.array([_END, _START]))

    def codes(self, tokens: np.ndarray) -> np.ndarray:
        at, which = self.lookup.find(tokens)
        codes = tokens.copy()
        codes[at] = self.ranks[which]
        return codes

    def fingerprints(self, codes: np.ndarray) -> np.ndarray:
        keys = np.empty_like(self.lookup.keys)
        keys[self.ranks] = self.lookup.keys
        known = codes < len(keys)
        out = codes.copy()
        out[known] = keys[codes[known]]
        return out

    def piece(self, words: np.ndarray, others: np.ndarray) -> np.ndarray:
        """The piece of each word; where a word has several, the other word of the pair decides."""
        place = W.mix(words) >> np.uint64(1)
        wide = np.flatnonzero(words < len(self.spread))
        place[wide] += W.mix(others[wide]) % self.spread[words[wide]]
        return place % np.uint64(self.pieces)

    def pack(self, words: np.ndarray, others: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """``columns``, packed by the pieces of ``words``."""
        piece, size, data = zip(*_pack(self.piece(words, others), *columns)) if len(words) else ((), (), ())
        piece = np.array(piece, np.int32)
        return pa.RecordBatch.from_arrays([pa.array(piece % self.parts), pa.array(piece), pa.array(size, pa.int64()), pa.array(data, pa.binary())], names=["part", "piece", "size", "data"])


@dataclass
class Estimates:
    """What the pieces of a model share."""

    tokens: int
    unseen: float  # chance of an unknown word
    kept: np.ndarray  # share kept of the counts 0, 1, ... and of all above ``DISCOUNTED``
    book: Book
    whole: np.ndarray  # contexts that may have pairs in several pieces
    sums: np.ndarray  # their count, kept counts, and counts of the words that follow them


@dataclass
class Model:
    tokens: int
    types: int
    unknown_log: float  # log10 chance of an unknown word
    start_log: float  # log10 backoff weight of the start of a text
    estimates: Broadcast
    pairs: DataFrame  # packed: context, word, count of the pair, count of the word

    @property
    def changes(self) -> DataFrame:
        """key, gain, base_gain: what each known word or seen pair (no base_gain) adds to the scores."""
        estimates = self.estimates

        def run(pairs: pa.Table) -> pa.Table:
            piece, book = _Piece(estimates.value, pairs), estimates.value.book
            words = piece.contexts != book.start
            contexts, before, after = map(book.fingerprints, (piece.contexts[words], piece.before, piece.after))
            base_gain = np.concatenate((piece.base_gain[words], np.full(len(before), np.nan)))
            return pa.table({
                "key": W.signed(np.concatenate((contexts, _pair_keys(before, after)))),
                "gain": np.concatenate((piece.gain[words], piece.pair_gain)), "base_gain": pa.array(base_gain, from_pandas=True),
            })

        # Contexts that are spread stand in every piece.
        return self.pairs.groupBy("piece").applyInArrow(run, "key long, gain double, base_gain double").dropDuplicates(["key"])


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, tokens, where each text begins) of each block, end tokens included."""
    data, begins = W.text_bytes(column)
    for lo, hi in W.blocks(begins):
        part = begins[lo : hi + 1]
        words, at = W.word_hashes(data[part[0] : part[-1]], part - part[0], W.SPACES)
        ends = at[1:] + np.arange(hi - lo)
        tokens = np.full(len(words) + hi - lo, _END, np.uint64)
        inner = np.ones(len(tokens), bool)
        inner[ends] = False
        tokens[inner] = words
        yield lo, tokens, np.append(0, ends + 1)


def _before(tokens: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The token before each one; a text's first follows the start."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[begins[:-1]] = _START
    return before


def _pair_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """One key for each pair: fingerprints are random bits, so a turned one and another give random bits again."""
    return (before << np.uint64(1) | before >> np.uint64(63)) ^ after


def _code_pair_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """``_pair_keys`` of words in the book's terms, whose ranks are no random bits."""
    return _pair_keys(W.mix(before), after)


def _pack(piece: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """(piece, rows, their columns) for each piece, in the order given.

    The first column is stored as differences, and bytes of equal weight stand together, so that little is left of small numbers.
    """
    order = np.argsort(piece.astype(np.min_scalar_type(int(piece.max()))), kind="stable")
    ends = np.cumsum(np.bincount(piece.astype(np.int64)))
    rows = np.stack([c.astype(np.uint64, copy=False)[order] for c in columns])
    for p, (lo, hi) in enumerate(zip(np.append(0, ends), ends)):
        if lo < hi:
            own = rows[:, lo:hi].copy()
            own[0, 1:] -= rows[0, lo : hi - 1]
            planes = own.view(np.uint8).reshape(len(columns), hi - lo, 8).transpose(0, 2, 1)
            yield p, int(hi - lo), pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(table: pa.Table | pa.RecordBatch, columns: int) -> Iterator[np.ndarray]:
    """The columns of each packed row."""
    for size, data in zip(table.column("size").to_pylist(), table.column("data")):
        planes = np.frombuffer(pa.decompress(data.as_buffer(), size * columns * 8, "zstd"), np.uint8)
        rows = np.ascontiguousarray(planes.reshape(columns, 8, size).transpose(0, 2, 1)).view(np.uint64)[:, :, 0]
        np.cumsum(rows[0], out=rows[0])
        yield rows


def _by_piece(*tables: pa.Table) -> Iterator[list[pa.Table]]:
    """The packed rows of one piece after the other."""
    pieces = [t.column("piece").to_numpy() for t in tables]
    for piece in np.unique(np.concatenate(pieces)):
        yield [t.filter(pa.array(p == piece)) for t, p in zip(tables, pieces)]


def _count_words(docs: DataFrame) -> DataFrame:
    """How often each word (key) stands in all texts, as n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            words, n = map(np.concatenate, zip(*held))
            words, at = np.unique(words, return_inverse=True)
            return pa.RecordBatch.from_arrays([W.signed(words), pa.array(np.bincount(at, n).astype(np.int64))], names=["key", "n"])

        for batch in batches:
            for _, tokens, _ in _tokens(batch.column(0)):
                held.append(np.unique(tokens, return_counts=True))
                size += len(held[-1][0])
                if size > _FLUSH:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    return docs.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _sum_pairs(held: list[np.ndarray]) -> np.ndarray:
    """Rows (context, word, n) with one for each pair."""
    before, after, n = np.concatenate(held, axis=1)
    _, first, at = np.unique(_code_pair_keys(before, after), return_index=True, return_inverse=True)
    return np.stack([before[first], after[first], np.bincount(at, n).astype(np.uint64)])


def _count_pairs(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """Every pair of neighbours in all texts, packed by context: context, word, count of the pair, count of the word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, held, size = shared.value, [], 0

        def counted() -> pa.RecordBatch:
            before, after, n = _sum_pairs(held)
            order = np.argsort(after)
            before, after, n = before[order], after[order], n[order]
            return book.pack(after, before, after, before, n)

        for batch in batches:
            for _, tokens, begins in _tokens(batch.column(0)):
                before, after = book.codes(_before(tokens, begins)), book.codes(tokens)
                _, first, n = np.unique(_code_pair_keys(before, after), return_index=True, return_counts=True)
                held.append(np.stack([before[first], after[first], n.astype(np.uint64)]))
                size += len(first)
                if size > book.flush:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    def by_context(counts: pa.Table) -> pa.Table:
        book, held, size, out = shared.value, [], 0, []
        for (piece,) in _by_piece(counts):
            pairs = _sum_pairs([np.stack([before, after, n]) for after, before, n in _unpack(piece, 3)])
            # A word outside the book has all its pairs here.
            words, at = np.unique(pairs[1], return_inverse=True)
            word_n = np.bincount(at, pairs[2]).astype(np.uint64)
            known = words < len(book.n)
            word_n[known] = book.n[words[known]]
            held.append(np.concatenate((pairs, word_n[at][None])))
            size += len(at)
            if size > book.flush:
                out.append(packed(held))
                held, size = [], 0
        return pa.Table.from_batches([*out, packed(held)] if held else out)

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        rows = np.concatenate(held, axis=1)
        rows = rows[:, np.argsort(rows[0])]
        return shared.value.pack(rows[0], rows[1], *rows)

    parts = shared.value.parts
    return docs.select("text").mapInArrow(count, _PACKED).repartition(parts, "part").groupBy("part").applyInArrow(by_context, _PACKED)


def _most_frequent(table: DataFrame, limit: int) -> int:
    """The smallest count that at most ``limit`` rows reach."""
    # Each count has a row at least, so the ``limit`` largest counts hold the cut.
    tail = table.groupBy("n").agg(F.count("*").alias("rows")).orderBy(F.desc("n")).limit(limit).toArrow()
    within = np.cumsum(tail["rows"].to_numpy()) <= limit
    return int(tail["n"].to_numpy()[within][-1]) if within.any() else 1 << 62


def discounts(seen: dict[int, int], most: int = DISCOUNTED) -> list[float]:
    """Good-Turing discount of the counts 1 to ``most``; ``seen`` has how many pairs stand once, twice, ...

    Where a small corpus gives no valid estimate, half a count is taken off.
    """
    n = [seen.get(r, 0) for r in range(most + 2)]
    top = (most + 1) * n[most + 1] / n[1] if n[1] else 1.0
    out = []
    for r in range(1, most + 1):
        d = ((r + 1) * n[r + 1] / (r * n[r]) - top) / (1 - top) if n[r] and top < 1 else 0.0
        out.append(d if 0 < d < 1 else (r - 0.5) / r)
    return out


def _tally(pairs: DataFrame, start: int, wide: int) -> pa.Table:
    """Sums over the pairs of each count, larger ones taken together: of all contexts (-1), of the first ``wide`` ones and of ``start``."""
    most = DISCOUNTED + 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for before, _, n, after_n in _unpack(batch, 4):
                capped = np.minimum(n, np.uint64(most)).astype(np.int64)
                own = np.flatnonzero((before < wide) | (before == start))
                of = np.concatenate((np.full(len(n), -1), before[own].astype(np.int64)))
                at, group = np.unique((of + 1) * (most + 1) + np.concatenate((capped, capped[own])), return_inverse=True)
                sums = [np.bincount(group, np.concatenate((x, x[own]))).astype(np.int64) for x in (np.ones(len(n)), n, after_n)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at // (most + 1) - 1, at % (most + 1), *sums)], names=["context", "n", "pairs", "total", "followers"])

    rows = pairs.mapInArrow(run, "context long, n long, pairs long, total long, followers long")
    return rows.groupBy("context", "n").agg(*(F.sum(c).alias(c) for c in ("pairs", "total", "followers"))).toArrow()


def train(docs: DataFrame, book: int = BOOK) -> Model:
    """Count words and pairs of all texts in ``docs`` and derive the model. Null texts count as empty ones.

    The ``book`` most frequent words travel with the tasks. The counts of pairs are stored as a table
    in the session's shared folder, which the model reads.
    """
    spark = docs.sparkSession
    words = materialize(_count_words(docs))
    first = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("types"), F.count_if(F.col("n") == 1).alias("once"),
        F.coalesce(F.sum(F.when(F.col("key") == int(_END), F.col("n"))), F.lit(0)).alias("texts"),
    ).first()
    tokens = max(first["tokens"], 1)
    unseen = min(max(first["once"] / tokens, 1 / (tokens + 1)), 0.5)
    top = words.where((F.col("n") >= _most_frequent(words, book)) & (F.col("key") != int(_END))).toArrow()  # at most ``book`` rows
    marks = np.array([_END, _START]), np.full(2, first["texts"])
    top = Book(*(np.concatenate(x) for x in zip(marks, (top["key"].to_numpy().view(np.uint64), top["n"].to_numpy()))), tokens)
    del words
    free_shuffles(spark)
    pairs = publish(_count_pairs(docs, spark.sparkContext.broadcast(top)), new_output_path(spark, "word_pairs"))
    tally = _tally(pairs, int(top.start), len(top.spread)).to_pylist()
    free_shuffles(spark)

    seen = {r["n"]: r["pairs"] for r in tally if r["context"] < 0}
    kept = np.array([0.0, *discounts(seen), 1.0])
    # The end has no followers; it is here for its count.
    whole = {int(top.end): np.array([first["texts"], 0.0, 0.0])} if first["texts"] else {}
    for r in tally:
        if r["context"] >= 0:
            sums = np.array([r["total"], r["total"] * kept[min(r["n"], DISCOUNTED + 1)], r["followers"]])
            whole[r["context"]] = whole.get(r["context"], 0) + sums
    estimates = Estimates(tokens, unseen, kept, top, np.array(list(whole), np.uint64), np.array(list(whole.values())).reshape(-1, 3))
    common = _Piece(estimates, pa.table({"size": [], "data": []}))
    start_log = common.gain[common.contexts == top.start]
    return Model(
        int(first["tokens"]), int(first["types"]), float(np.log10(unseen)), float(start_log[0]) if len(start_log) else 0.0,
        spark.sparkContext.broadcast(estimates), pairs,
    )


class _Piece:
    """Chances of the contexts and pairs in one piece of a model, as changes of an unknown word's."""

    def __init__(self, shared: Estimates, pairs: pa.Table):
        self.before, self.after, n, after_n = np.concatenate([np.zeros((4, 0), np.uint64), *_unpack(pairs, 4)], axis=1)
        self.contexts, at = np.unique(np.concatenate((self.before, shared.whole)), return_inverse=True)
        at, whole = at[: len(n)], at[len(n) :]
        kept = n * shared.kept[np.minimum(n, np.uint64(DISCOUNTED + 1)).astype(np.int64)]
        sums = np.stack([np.bincount(at, x, len(self.contexts)) for x in (n, kept, after_n)], axis=1).astype(float)
        sums[whole] = shared.sums
        count, all_kept, followers = sums.T
        # One event of each context is set aside, so that none is left without weight for unseen words.
        total, share = count + 1, (1 - shared.unseen) / shared.tokens
        backoff = np.log10(np.maximum(1 - all_kept / total, 1e-12) / np.maximum(1 - share * followers, 1e-12))
        start = self.contexts == shared.book.start
        # A known word changes its own chance and, as the context of the next token, that one's.
        self.gain = backoff + np.where(start, 0.0, np.log10(share * count / shared.unseen))
        self.base_gain = np.where(start, np.nan, np.log10((count + ADDED) / ADDED))
        self.pair_gain = np.log10(kept / total[at]) - backoff[at] - np.log10(share * after_n)


def _asked(docs: DataFrame, key: str, estimates: Broadcast, book: int) -> DataFrame:
    """All tokens of ``docs``, packed by the word before them: ``key`` of the text, word before, word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held, size = estimates.value.book, [], 0

        def packed() -> pa.RecordBatch:
            rows = np.concatenate(held, axis=1)
            return words.pack(rows[1], rows[2], *rows)

        for batch in batches:
            keys = batch.column(1).to_numpy().view(np.uint64)
            for lo, tokens, begins in _tokens(batch.column(0)):
                text = np.repeat(keys[lo : lo + len(begins) - 1], np.diff(begins))
                held.append(np.stack([text, words.codes(_before(tokens, begins)), words.codes(tokens)]))
                size += len(tokens)
                if size > min(book, words.flush):
                    yield packed()
                    held, size = [], 0
        if held:
            yield packed()

    return docs.select("text", key).mapInArrow(run, _PACKED)


_SUMS = ("n_tokens", "copies", "n_known", "base_score", "score")


def score(docs: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",), book: int = BOOK) -> DataFrame:
    """``keep`` columns of each document with n_tokens, n_known, base_score and score.

    ``base_score`` is the log10 chance under word counts raised by 0.1 with one
    unknown word, ``score`` that of the model.  Null texts count as empty ones,
    which have the end token only.  Repeated rows get equal scores.  Kept columns
    named like a result column give way to it.  A task gathers ``book``
    tokens at most, up to one block of texts, before it sends them to their pieces.
    """
    estimates = model.estimates

    def judge(pairs: pa.Table, asked: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Texts and their sums, for each packed row of one piece."""
        piece, book = _Piece(estimates.value, pairs), estimates.value.book
        contexts, ids = W.Lookup(piece.contexts), _code_pair_keys(piece.before, piece.after)
        order = np.argsort(ids)
        seen, gains = W.Lookup(ids[order]), piece.pair_gain[order]
        for text, before, after in _unpack(asked, 3):
            new = np.append(True, text[1:] != text[:-1])
            of, n = np.cumsum(new) - 1, int(new.sum())
            # The end of a text is no context, so its own count is asked for here.
            ends = np.flatnonzero(after == book.end)
            at, which = contexts.find(np.concatenate((before, after[ends])))
            at = np.concatenate((of, of[ends]))[at]
            known = ~np.isnan(piece.base_gain[which])
            at_pair, pair = seen.find(_code_pair_keys(before, after))
            yield text[new], np.stack([
                np.bincount(of, minlength=n), np.bincount(of[before == book.start], minlength=n), np.bincount(at[known], minlength=n),
                np.bincount(at[known], piece.base_gain[which[known]], n),
                np.bincount(at, piece.gain[which], n) + np.bincount(of[at_pair], gains[pair], n),
            ])

    def run(pairs: pa.Table, asked: pa.Table) -> pa.Table:
        texts, sums = np.zeros(0, np.uint64), np.zeros((len(_SUMS), 0))
        for own_pairs, own_asked in _by_piece(pairs, asked):
            if own_asked.num_rows:
                found, more = zip(*judge(own_pairs, own_asked))
                texts, at = np.unique(np.concatenate((texts, *found)), return_inverse=True)
                sums = np.stack([np.bincount(at, x, len(texts)) for x in np.concatenate((sums, *more), axis=1)])
        return pa.table([W.signed(texts), *map(pa.array, sums)], names=[key, *_SUMS])

    # Equal texts have equal scores, so the text's hash stands for the row.
    key = "_text_key"
    keyed = docs.withColumn(key, F.xxhash64(F.coalesce("text", F.lit(""))))
    asked = _asked(keyed, key, estimates, book)
    parts = estimates.value.book.parts
    pairs, asked = (t.repartition(parts, "part").groupBy("part") for t in (model.pairs, asked))
    found = pairs.cogroup(asked).applyInArrow(run, f"{key} long, " + ", ".join(f"{c} double" for c in _SUMS))
    sums = found.groupBy(key).agg(*(F.sum(c).alias(c) for c in _SUMS))
    n_tokens, n_known, base, gain = (F.col(c) / F.col("copies") for c in _SUMS if c != "copies")
    base_log = float(np.log10(ADDED) - np.log10(model.tokens + ADDED * (model.types + 1)))
    scores = sums.select(
        key, F.round(n_tokens).cast("long").alias("n_tokens"), F.round(n_known).cast("long").alias("n_known"),
        (base + n_tokens * base_log).alias("base_score"), (gain + n_tokens * model.unknown_log).alias("score"),
    )
    results = scores.columns[1:]
    keep = [c for c in keep if c.lower() not in results]
    return keyed.select(*keep, key).join(apart(scores), key).select(*keep, *results)


def held_out(doc_id: Column, parts: int = 10, part: int = 0) -> Column:
    """True for the ids whose checksum falls into ``part`` of ``parts``; false for null."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def run_katz_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score of every document under a model of nine tenths of them."""
    prepare(spark)
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").withColumn("held_out", held_out(F.col("doc_id")))
    model = train(docs.where("NOT held_out"))
    scored = score(docs, model, keep=("doc_id", "held_out"))
    return scored.withColumn("train_tokens", F.lit(model.tokens).cast("long"))
