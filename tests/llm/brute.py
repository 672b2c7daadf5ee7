"""Plain one-machine versions of the corpus operators, for comparison on small rows."""

import hashlib
import math
import re
from collections import Counter, defaultdict

from revlens.llm.katz import discounts


def ascii_lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, ascii_lower(text or ""))


def smallest_reachable(ids, links):
    """The smallest id that each id reaches over ``links``."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in root}


def near_duplicates(rows, size=5, percent=85):
    """{doc_id: (n_shingles, component_id)} by comparing all pairs."""
    sets = {}
    for doc, text in rows:
        w = words(text)
        sets[doc] = {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    ids = sorted(sets)
    links = [
        (a, b)
        for i, a in enumerate(ids)
        for b in ids[i + 1 :]
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    root = smallest_reachable(ids, links)
    return {d: (len(sets[d]), root[d]) for d in ids}


def benchmark_hits(docs, items, size=10):
    """{doc_id: (n_words, n_hit, items found)} by looking for every window everywhere."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = {}
    for item, text in items:
        w = words(text, pattern)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(str(item))
    out = {}
    for doc, text in docs:
        w, hit, found = words(text, pattern), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if own := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= own
        out[doc] = (len(w), len(hit), sorted(found))
    return out


def repeated_bytes(rows, length=200):
    """{doc_id: (n_bytes, n_removed, n_spans, sha256 of what stays)} by counting every string."""
    texts = [(doc, (text or "").encode()) for doc, text in rows]
    seen = {}
    for _, t in texts:
        for i in range(len(t) - length + 1):
            seen[t[i : i + length]] = seen.get(t[i : i + length], 0) + 1
    out = {}
    for doc, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        kept = bytes(c for c, g in zip(t, gone) if not g)
        out[doc] = (len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def katz_scores(texts, asked):
    """(log10 chance, known tokens) of each asked text under a backoff model of all pairs in ``texts``."""
    def tokens(text):
        return ["<start>", *words(text), "<end>"]

    pairs = Counter(p for t in texts for p in zip(tokens(t), tokens(t)[1:]))
    single = Counter(w for t in texts for w in tokens(t)[1:])
    every = sum(single.values())
    unseen = min(max(sum(n == 1 for n in single.values()) / every, 1 / (every + 1)), 0.5)
    factors = discounts(Counter(pairs.values()))
    followers = defaultdict(dict)
    for (before, word), n in pairs.items():
        followers[before][word] = n

    def chance(word):
        return (1 - unseen) * single[word] / every if word in single else unseen

    def log_chance(before, word):
        own = followers.get(before)
        if own is None:
            return math.log10(chance(word))
        total = sum(own.values()) + 1
        kept = {w: n * (factors[n - 1] if n <= len(factors) else 1) / total for w, n in own.items()}
        return math.log10(kept[word] if word in own else (1 - sum(kept.values())) / (1 - sum(map(chance, own))) * chance(word))

    return [(sum(map(log_chance, t, t[1:])), sum(w in single for w in t[1:])) for t in map(tokens, asked)]
