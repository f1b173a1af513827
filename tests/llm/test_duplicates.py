"""Exact and near duplicates and repeated passages against brute-force versions."""

import hashlib
import itertools
import random
import re

from tessera.llm.exact_dups import exact_duplicates
from tessera.llm.near_dups import near_duplicates
from tessera.llm.passages import without_repeated_passages

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def words_of(text):
    return [w for w in SPACE.split(text or "") if w]


def edited(rng, text, share):
    return " ".join(f"edit{rng.randrange(10**6)}" if rng.random() < share else w for w in text.split())


def test_texts_that_very_many_rows_share_are_cut_and_joined(frame):
    rows = [(i, "the same  text" if i % 3 else "the same\ntext") for i in range(2, 3500)] + [(-5, "the same text"), (None, "the same text")]
    rows += [(5000 + i, "pair") for i in range(2)] + [(6000 + i, f"own {i}") for i in range(50)]
    out = {r.doc_id: r for r in exact_duplicates(frame(rows)).collect()}
    shared = [out[i] for i, text in rows if text.startswith("the")]
    assert {(r.keep_id, r.group_size) for r in shared} == {(-5, 3500)} and [r.doc_id for r in shared if r.kept] == [-5]
    assert [(out[i].keep_id, out[i].group_size, out[i].kept) for i in (5000, 5001, 6000)] == [(5000, 2, True), (5000, 2, False), (6000, 1, True)]


def test_exact_duplicates(spark, frame, prose):
    a, b = prose(30), prose(3000)
    rows = [(5, a), (3, a.replace(" ", "\n\t")), (9, a + " "), (8, b), (7, b), (1, None), (2, ""), (4, " "), (6, "A"), (10, "a"),
            (11, "a b"), (12, "a b"), (6, "A"), (None, "A"), (None, "alone")] + [(100 + i, "hot") for i in range(500)]
    out = exact_duplicates(frame(rows)).collect()
    groups = {}
    for i, t in rows:
        groups.setdefault(SPACE.sub(" ", t or ""), []).append(i)
    want = {hashlib.sha256(t.encode()).hexdigest(): (min((i for i in ids if i is not None), default=None), len(ids)) for t, ids in groups.items()}
    assert len(out) == len(rows)
    assert {(r.text_sha256, r.keep_id, r.group_size) for r in out} == {(k, *v) for k, v in want.items()}
    assert sorted(r.text_sha256 for r in out if r.kept) == sorted(want)
    assert all(r.doc_id == r.keep_id for r in out if r.kept)
    assert exact_duplicates(frame([])).count() == 0


def brute_components(rows, k, percent):
    sets = {}
    for i, t in rows:
        w = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[j:j + k]) for j in range(max(1, len(w) - k + 1))} if w else set()
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


def test_near_duplicates_find_every_link(frame, prose):
    rng = random.Random(5)
    rows = [(1, None), (2, ""), (3, "one two"), (4, "ONE  two"), (5, "one"), (6, "Été x"), (7, "été x")]
    base = prose(120)
    # a family with members on both sides of the threshold, so that some hang on by one link
    rows += [(100 + i, edited(rng, base, rng.random() * 0.12)) for i in range(330)]
    rows += [(600 + i, prose(20) + " " + base) for i in range(10)]
    chain = prose(200).split()
    rows += [(700 + i, " ".join(chain[4 * i:4 * i + 100])) for i in range(20)]
    rows += [(800 + i, prose(rng.randrange(1, 60))) for i in range(60)] + [(900, prose(20000)), (901, "same text again"), (902, "same text again")]
    rng.shuffle(rows)
    out = near_duplicates(frame(rows), shingle=4).collect()
    want = brute_components(rows, 4, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == want and len(out) == len(rows)
    assert all(r.kept == (r.component_id == r.doc_id) for r in out)
    assert near_duplicates(frame([])).count() == 0
    alone = near_duplicates(frame([(None, "some words"), (4, "some words"), (4, "some words")])).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in alone) == [(0, None, True), (4, 4, True), (4, 4, True)]


def brute_passages(rows, k):
    first = {}
    for i, t in sorted(rows, key=lambda r: r[0]):
        w = words_of(t)
        for j in range(len(w) - k + 1):
            first.setdefault(tuple(w[j:j + k]), i)
    out = {}
    for i, t in rows:
        w = words_of(t)
        gone = {p for j in range(len(w) - k + 1) if first[tuple(w[j:j + k])] < i for p in range(j, j + k)}
        out[i] = (len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone))
    return out


def test_repeated_passages(frame, prose):
    rng = random.Random(8)
    shared, exact = prose(80), prose(50)
    rows = [(i, f"{prose(rng.randrange(70))} {shared if i % 3 else exact} {prose(rng.randrange(70))}") for i in range(60)]
    rows += [(100, None), (101, ""), (102, exact), (103, " ".join(exact.split()[:49])), (104, shared + "\n" + shared),
             (105, "a " * 300), (106, "a " * 60), (107, prose(30000)), (108, f"x {prose(10)} {exact.replace(' ', '  ')} y")]
    rng.shuffle(rows)
    for width in (1 << 18, 1 << 3 << 3):  # the second sketch is far too small: more work, same result
        out = without_repeated_passages(frame(rows), sketch_width=width).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in out} == brute_passages(rows, 50)
    assert without_repeated_passages(frame([]), sketch_width=1 << 18).count() == 0
    assert without_repeated_passages(frame([(None, exact), (1, exact)]), sketch_width=1 << 18).where("n_removed > 0").count() == 0
