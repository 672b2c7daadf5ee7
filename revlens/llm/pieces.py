"""Encoding texts with a SentencePiece BPE model, and decoding ids, in vectorised merge rounds.

The model merges the neighbouring symbols that form its best piece, leftmost
first, until no pair forms one.  Merges never cross the space before a word, so
a block of texts is cut into words and every distinct word is merged once.  All
words advance together: a round finds the best pair of each word, merges it and
closes the gaps; words without a pair leave.  Further places with the same best
pair join the round where no merge of the first could have changed them.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from revlens.llm import words as W
from revlens.session import prepare

SPACE = "▁"
#: Longer runs of symbols are merged one by one from a heap, since their rounds could be as many as their symbols.
LONG_RUN = 1000
_NONE = np.iinfo(np.int32).max
_CODE_POINTS = 0x110000

# The library turns every byte that begins no character into one replacement character.
codecs.register_error("replace_each_byte", lambda error: ("�", error.start + 1))


class Pieces(NamedTuple):
    """A model's tables.  Symbols are piece ids, or ``size`` plus the code point of a character without a piece."""

    size: int
    begin: int
    end: int
    characters: np.ndarray
    #: Pairs that form a piece (left << 32 | right), sorted, and the turn of each: lower turns merge first.
    pairs: np.ndarray
    turns: np.ndarray
    #: By turn: the piece, the last turn of equal score, and whether the piece only takes part in pieces of later turns.
    merged: np.ndarray
    last_equal: np.ndarray
    settled: np.ndarray
    #: Pairs of characters that stand side by side in some piece.
    adjacent: np.ndarray
    #: Bytes of each piece's text, where they begin, whether it opens with a space, and the ids of single bytes.
    surface: np.ndarray
    surface_at: np.ndarray
    spaced: np.ndarray
    bytes: np.ndarray


def load(model_file: str) -> Pieces:
    """Tables of a BPE model with byte pieces and no text normalisation but the space before a text."""
    model = SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(size)]
    raw = np.array([model.is_byte(i) for i in range(size)])
    ids = {p: i for i, p in enumerate(names) if not (raw[i] or model.is_control(i) or model.is_unknown(i))}
    if raw.sum() != 256 or model.normalize(" ﬁ  a") != f"{SPACE * 2}ﬁ{SPACE * 2}a" or any(SPACE in p.lstrip(SPACE) for p in ids):
        raise ValueError(f"{model_file} is not a BPE model with byte pieces, words that open with their space, and texts left as they are")
    characters = np.arange(size, size + _CODE_POINTS, dtype=np.int64)
    for p, i in ids.items():
        if len(p) == 1:
            characters[ord(p)] = i
    characters[ord(" ")] = characters[ord(SPACE)]

    scores = {i: model.get_score(i) for i in ids.values()}
    symbol = {chr(c): int(characters[c]) for c in {ord(c) for p in ids for c in p}} | ids
    pairs, overtaken = {}, set()
    for p, i in ids.items():
        for left, right in ((p[:k], p[k:]) for k in range(1, len(p))):
            if left in symbol and right in symbol:
                pairs[symbol[left] << 32 | symbol[right]] = i
                overtaken |= {ids[part] for part in (left, right) if part in ids and scores[ids[part]] <= scores[i]}
    keys = np.array(sorted(pairs), np.int64)
    merged = np.array([pairs[k] for k in keys.tolist()], np.int64)
    score = np.array([scores[i] for i in merged.tolist()])
    order = np.argsort(-score, kind="stable")
    turns = np.empty(len(keys), np.int32)
    turns[order] = np.arange(len(keys))
    adjacent = {symbol[a] << 32 | symbol[b] for p in ids for a, b in zip(p, p[1:])}
    hidden = {model.bos_id(), model.eos_id(), model.pad_id()} | {i for i in range(size) if model.is_control(i)}
    texts = [b"" if i in hidden else bytes([int(p[1:-1], 16)]) if raw[i] else p.replace(SPACE, " ").encode() for i, p in enumerate(names)]
    texts[model.unk_id()] = model.decode([model.unk_id()]).encode()
    return Pieces(
        size, model.bos_id(), model.eos_id(), characters, keys, turns,
        merged[order], np.searchsorted(-score[order], -score[order], "right") - 1, ~np.isin(merged[order], list(overtaken)),
        np.array(sorted(adjacent), np.int64), np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]),
        np.array([p.startswith(SPACE) for p in names]), np.flatnonzero(raw)[np.argsort([int(names[i][1:-1], 16) for i in np.flatnonzero(raw)])],
    )


def _find(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return at, keys[at] == values


def _turns(pieces: Pieces, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    at, known = _find(pieces.pairs, left << 32 | right)
    return np.where(known, pieces.turns[at], _NONE)


def _starts(run: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate(([True], run[1:] != run[:-1]))[: len(run)])


def _merge_long(pieces: Pieces, symbols: np.ndarray) -> np.ndarray:
    """One run of symbols, merged pair by pair."""
    now = symbols.tolist()
    before, after = list(range(-1, len(now) - 1)), [*range(1, len(now)), -1]
    table = dict(zip(pieces.pairs.tolist(), zip(pieces.last_equal[pieces.turns].tolist(), pieces.merged[pieces.turns].tolist())))
    heap = []

    def add(i: int, j: int) -> None:
        if i >= 0 and j >= 0 and (found := table.get(now[i] << 32 | now[j])):
            heapq.heappush(heap, (found[0], i, now[i], now[j], found[1]))

    for i in range(len(now) - 1):
        add(i, i + 1)
    while heap:
        _, i, left, right, piece = heapq.heappop(heap)
        j = after[i]
        if now[i] != left or j < 0 or now[j] != right:
            continue  # one of the two has merged otherwise
        now[i], now[j], after[i] = piece, -1, after[j]
        if after[j] >= 0:
            before[after[j]] = i
        add(before[i], i)
        add(i, after[i])
    return np.array([s for s in now if s >= 0], np.int64)


def merge(pieces: Pieces, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all words after their last merge; ``word`` numbers them in order and tells whose each symbol is."""
    run, owner, done = word, np.arange(word[-1] + 1 if len(word) else 0), []
    if np.bincount(run).max(initial=0) > LONG_RUN:
        # Characters that no piece holds side by side never merge across, so words fall into shorter runs there.
        apart = ~_find(pieces.adjacent, symbols[:-1] << 32 | symbols[1:])[1] | (word[1:] != word[:-1])
        run = np.concatenate(([0], np.cumsum(apart)))
        owner = word[_starts(run)]
        lengths = np.bincount(run)
        for long in np.flatnonzero(lengths > LONG_RUN):
            merged = _merge_long(pieces, symbols[run == long])
            done.append((merged, np.full(len(merged), long)))
        short = lengths[run] <= LONG_RUN
        symbols, run = symbols[short], run[short]
    turns = np.full(len(symbols), _NONE, np.int32)
    inside = np.flatnonzero(run[1:] == run[:-1])
    turns[inside] = _turns(pieces, symbols[inside], symbols[inside + 1])
    while len(symbols):
        starts = _starts(run)
        best, size = np.minimum.reduceat(turns, starts), np.diff(starts, append=len(run))
        closed = best == _NONE
        if closed.any():
            leave = np.repeat(closed, size)
            done.append((symbols[leave], run[leave]))
            symbols, run, turns, best, size = symbols[~leave], run[~leave], turns[~leave], best[~closed], size[~closed]
            if not len(symbols):
                break
        at = np.flatnonzero(turns <= np.repeat(pieces.last_equal[best], size))
        # Of overlapping places every other one merges, from the left; pieces that others could overtake merge once.
        place = np.arange(len(at))
        chain = np.concatenate(([True], at[1:] != at[:-1] + 1))
        even = (place - np.maximum.accumulate(np.where(chain, place, 0))) % 2 == 0
        even &= pieces.settled[turns[at]]
        even[_starts(run[at])] = True
        at = at[even]
        symbols[at] = pieces.merged[turns[at]]
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        symbols, run, turns = symbols[stay], run[stay], turns[stay]
        at -= np.arange(len(at))
        turns[at] = _NONE
        for left in (at[at > 0] - 1, at[at + 1 < len(run)]):
            left = left[run[left] == run[left + 1]]
            turns[left] = _turns(pieces, symbols[left], symbols[left + 1])
    if not done:
        return symbols, run
    symbols, run = map(np.concatenate, zip(*done))
    order = np.argsort(run, kind="stable")
    return symbols[order], owner[run[order]]


def _as_ids(pieces: Pieces, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols with every character that has no piece spelled out in UTF-8 bytes."""
    code = symbols - pieces.size
    if (code < 0).all():
        return symbols, word
    size = np.where(code < 0, 1, 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF))
    ids, word, code, left = (np.repeat(x, size) for x in (symbols, word, code, np.cumsum(size)))
    left -= np.arange(len(ids)) + 1
    size = np.repeat(size, size)
    spelled = np.flatnonzero(code >= 0)
    code, size, left = code[spelled], size[spelled], left[spelled]
    lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[size]
    ids[spelled] = pieces.bytes[np.where(left == size - 1, lead | code >> 6 * left, 0x80 | code >> 6 * left & 0x3F)]
    return ids, word


def _encode_words(pieces: Pieces, data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the bytes ``data``, and where those of each part begin; parts begin where a word does."""
    space = data == 0x20
    opens = space.copy()
    opens[1:] &= ~space[:-1]
    opens[begins[:-1][begins[:-1] < begins[1:]]] = True
    at = np.flatnonzero(opens)
    ends = np.append(at, len(data)).astype(np.int32)
    coded = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
    own, own_begins = W.text_bytes(coded.dictionary)
    count = np.concatenate(([0], np.cumsum(own & 0xC0 != 0x80)))[own_begins]
    characters = np.frombuffer(own.tobytes().decode().encode("utf-32-le"), np.uint32)
    word = np.repeat(np.arange(len(count) - 1), np.diff(count))
    ids, word = _as_ids(pieces, *merge(pieces, pieces.characters[characters], word))
    first = np.searchsorted(word, np.arange(len(count)))
    which = coded.indices.to_numpy()
    size = np.diff(first)[which]
    until = np.concatenate(([0], np.cumsum(size)))
    flat = ids[np.repeat(first[which] - until[:-1], size) + np.arange(until[-1])]
    return flat, until[np.searchsorted(at, begins)]


def _word_parts(data: np.ndarray) -> Iterator[np.ndarray]:
    """A long text in parts of about one block, cut before the space of a word."""
    lo = 0
    while lo < len(data):
        hi = lo + W.BLOCK_BYTES
        while hi < len(data):
            near = data[hi - 1 : hi + W.BLOCK_BYTES]
            cuts = np.flatnonzero((near[1:] == 0x20) & (near[:-1] != 0x20))
            hi += cuts[0] if len(cuts) else W.BLOCK_BYTES
            if len(cuts):
                break
        yield data[lo:hi]
        lo = hi


def encode(pieces: Pieces, texts: pa.Array) -> Iterator[np.ndarray]:
    """The ids of each text, begin and end included; null counts as empty."""
    data, begins = W.text_bytes(pc.replace_substring(texts, SPACE, " "))  # the model knows no difference
    for lo, hi in W.blocks(begins):
        part = begins[lo : hi + 1] - begins[lo]
        block = data[begins[lo] : begins[hi]]
        # A text that is not empty gets a space in front.
        some = part[:-1] < part[1:]
        block = np.insert(block, part[:-1][some], 0x20)
        part = part + np.concatenate(([0], np.cumsum(some)))
        if hi == lo + 1:
            found = [_encode_words(pieces, p, np.array([0, len(p)]))[0] for p in _word_parts(block)]
            ids, at = np.concatenate([np.zeros(0, np.int64), *found]), [0, sum(map(len, found))]
        else:
            ids, at = _encode_words(pieces, block, part)
        for i, j in zip(at[:-1], at[1:]):
            yield np.concatenate(([pieces.begin], ids[i:j], [pieces.end]))


def _plain_text(pieces: Pieces, ids: np.ndarray) -> str:
    parts = []
    for at in range(0, len(ids), W.BLOCK_BYTES // 4):
        part = ids[at : at + W.BLOCK_BYTES // 4]
        begins, ends = pieces.surface_at[part], pieces.surface_at[part + 1]
        until = np.cumsum(ends - begins)
        parts.append(pieces.surface[np.repeat(ends - until, ends - begins) + np.arange(until[-1])].tobytes())
    return b"".join(parts).decode("utf-8", "replace_each_byte")


def decode(pieces: Pieces, ids: np.ndarray) -> str:
    """The text of a list of ids, without the space put in front of it.  Bytes that form no character become U+FFFD."""
    hidden = pieces.surface_at[ids] == pieces.surface_at[ids + 1]
    # A begin or end within the text parts the bytes beside it.
    cuts = [-1, *np.flatnonzero(hidden), len(ids)]
    text = "".join(_plain_text(pieces, ids[i + 1 : j]) for i, j in zip(cuts, cuts[1:]) if i + 1 < j)
    return text[1:] if text and pieces.spaced[ids[hidden.argmin()]] else text


def encode_texts(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and digests of the ids of every whole text and of the text they decode to.

    ``ids_sha256`` is over the ids as little-endian unsigned 32-bit integers, begin
    and end included; ``decoded_sha256`` over the decoded text in UTF-8.  A null text
    counts as empty and has the begin and the end only.  Columns of ``docs`` with
    the name of a new one give way to it; the text itself is left out.
    """
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(load(model_file))  # the size of the vocabulary, a few MB

    def start():
        def compute(column: pa.Array) -> list[pa.Array]:
            counts, coded, decoded = [], [], []
            for ids in encode(shared.value, column):
                counts.append(len(ids))
                coded.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
                decoded.append(hashlib.sha256(decode(shared.value, ids).encode()).hexdigest())
            return [pa.array(counts, pa.int64()), pa.array(coded, pa.string()), pa.array(decoded, pa.string())]

        return compute

    added = StructType([StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())])
    return W.add_columns(docs, [text_col], [c for c in docs.columns if c != text_col], added, start)


def run_token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of the documents table, with the model in the folder TOKENIZER_DIR names."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
