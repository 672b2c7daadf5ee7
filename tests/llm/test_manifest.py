"""The manifest against a plain tree, on small made-up rows and blocks of a few nodes."""

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from revlens.llm import manifest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row, more=0):
    doc, text, lang, source, n = row
    values = (doc, source, lang, None if n is None else n + more, text)
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The top of a tree, and for each node the siblings beside its way there, each with whether it stands left."""
    ways, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        upper, over = [], []
        for i in range(0, len(nodes), 2):
            run = nodes[i : i + 2]
            upper.append(digest("".join(run)))
            over.append([leaf for part in below[i : i + 2] for leaf in part])
            if len(run) == 2:
                for own, other, left in ((i, run[1], False), (i + 1, run[0], True)):
                    for k in below[own]:
                        ways[k].append((other, left))
            else:
                for k in below[i]:
                    ways[k].append(("", False))
        nodes, below = upper, over
    return nodes[0], ways


def fold(node, way):
    for other, left in way:
        node = digest(other + node if left else node + other)
    return node


def plain(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: ("" if r[2] is None else "=" + r[2], r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[2], []).append(row)
    tops = {lang: climb([leaf(r) for r in own]) for lang, own in groups.items()}
    root, over = climb([top for top, _ in tops.values()])
    out = []
    for (lang, own), above in zip(groups.items(), over):
        for row, way in zip(own, tops[lang][1]):
            way = way + above
            more = int(crc32(str(row[0]).encode()) % 7 == 0)
            folded = fold(leaf(row, more), way)
            out.append((row[0], leaf(row), tops[lang][0], root, digest("".join(s for s, _ in way)), folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("count, levels", [(0, 12), (1, 12), (5, 1), (70, 2), (70, 12)])
def test_equals_a_plain_tree(spark, count, levels):
    rows = [(i * 3, f"text {i} é", ["en", "en", "de", None, "", "zz"][i % 6 if i % 5 else 0], "web", None if i % 4 == 1 else i) for i in range(count)]
    rows += [(7, None, None, None, None), (7, None, None, None, None)] if count > 5 else []
    docs = spark.createDataFrame(rows, DOCS).withColumn("leaf", F.lit("own"))
    got = sorted((tuple(r) for r in manifest.tamper_check(docs, levels=levels).collect()), key=str)
    assert got == (plain(rows) if rows else [])


def test_versions_share_all_but_the_way_up():
    levels = manifest.build([str(i) for i in range(5)], 3)
    changed = manifest.build(["0", "1", "2", "3", "new"], 3)
    assert manifest.copy_path(levels, 4, "new") == [level[-1] for level in changed]
    assert all(old[:-1] == new[:-1] for old, new in zip(levels, changed))
