import math
import random
import re
from collections import Counter

from tessera.llm.ranking import ranked


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranks(docs, items, most):
    """Every document scored against every item."""
    docs = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    size = sum(sum(c.values()) for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    out = set()
    for item in {i for i, _ in items if i is not None}:
        asked = Counter(t for i, text in set(items) if i == item for t in terms(text))
        scores = []
        for doc, own in docs:
            m = 75 + 25 * sum(own.values()) * len(docs) // size
            score = sum(k * math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * m))
                        for t, k in asked.items() if own[t])
            if score:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)}
    return out


def test_ranks_equal_scoring_everything(frame, spark):
    rng = random.Random(11)
    text = lambda n: " ".join(f"T{min(int(rng.expovariate(0.05)), 200)}é" if rng.random() < 0.9 else "a-b's" for _ in range(n))
    docs = [(i, text(rng.randrange(1, 60))) for i in range(900)]
    docs += [(1000 + i, docs[3][1]) for i in range(200)] + [(-1, None), (-2, ""), (-3, "..."), (None, docs[3][1]), (5000, "t1é " * 50000)]
    items = [(i, text(rng.randrange(1, 30))) for i in range(30)] + [(50, docs[3][1]), (50, docs[3][1]), (51, "nowhere"), (52, None), (53, "..."), (None, "t1é")]
    items += [(60, text(5)), (60, text(6))]
    found = ranked(frame(docs), spark.createDataFrame(items, "item_id int, text string").selectExpr("*", "1 as term", "2 as number"), most=10)
    got = [tuple(r) for r in found.collect()]
    assert set(got) == plain_ranks(docs, items, 10) and len(got) == len(set(got))


def test_empty_tables(frame, spark):
    items = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert ranked(frame([]), items).count() == 0
    assert ranked(frame([(1, "a b")]), items.limit(0)).count() == 0
