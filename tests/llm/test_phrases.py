import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest

from cellvet.llm.phrases import NEVER, PhraseSettings, count_chunk, hash_words, mine_phrases, split_words, turn

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def mine_by_hand(docs, least, longest, top):
    n, f = Counter(), Counter()
    for lang, text in docs:
        for piece in re.split("[.,;:!?\n\v\f\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    f = {p: a for p, a in f.items() if a >= least}
    kept = []
    for (lang, *words), a in f.items():
        inside = [p for p in f if p[0] == lang and len(p) - 1 > len(words) and f[p] >= a]
        if len(words) < 2 or any(list(p[i : i + len(words)]) == words for p in inside for i in range(1, len(p))):
            continue
        cuts = [(f[lang, *words[:k]], f[lang, *words[k:]], k) for k in range(1, len(words))]
        score, _, l, r = min((1000 * a * n[lang] // (l * r), k, l, r) for l, r, k in cuts)
        kept.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranked = []
    for lang in {k[0] for k in kept}:
        best = sorted(k for k in kept if k[0] == lang)[:top]
        ranked += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (_, s, a, p, l, r) in enumerate(best, 1)]
    return sorted(ranked)


@pytest.mark.parametrize("table_bits", [23, 15])
@pytest.mark.parametrize("shards", [1, 3])
def test_phrases_match_brute_force(spark, shards, table_bits):
    rng = random.Random(5)
    words = ["a", "B", "é", "new", "york", "x" * 300, "ÉA"]
    some = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", "\n"]) for _ in range(rng.randrange(60)))
    docs = [(rng.choice(["en", "fr", None]), some() + "The New York Times, a a a a a a") for _ in range(150)]
    docs += [("en", None), ("en", ""), (None, " . "), ("de", "one two"), *[("fr", "copied text of five words")] * 40]
    frame = spark.createDataFrame(docs, "lang string, text string")
    got = mine_phrases(frame, 25, settings=PhraseSettings(30, 5, shards, table_bits)).collect()
    assert sorted(map(tuple, got)) == mine_by_hand(docs, 30, 5, 25)
    assert len(got) > 20


def test_phrases_that_share_table_entries_are_counted_whole(spark):
    rng = random.Random(8)
    docs = [("en", " ".join(f"w{4 * i + k}" for k in range(4)) + f" . {j}") for i in range(500) for j in range(rng.randrange(5, 9))]
    rng.shuffle(docs)
    got = mine_phrases(spark.createDataFrame(docs, "lang string, text string"), 600, settings=PhraseSettings(5, 5, 3, 15)).collect()
    assert sorted(map(tuple, got)) == mine_by_hand(docs, 5, 5, 600)


def test_only_phrases_that_reached_the_threshold_are_spelt():
    texts, table = [b"New York is new, rare words"] * 3, np.full(1 << 15, NEVER, np.uint8)
    rows = lambda step: [r for batch in count_chunk("en", texts, table, step, PhraseSettings()) for r in batch.to_pylist()]
    assert [r["spelt"] for r in rows(0) if r["spelt"]] == [{"lang": "en", "size": 0, "phrase": ""}]
    assert sorted(r["n"] for r in rows(0) if r["key"] is not None) == [3, 3, 3, 3, 6]
    spelt, _ = split_words([b"new york"])
    first, hashes = hash_words("en", spelt)
    table[turn(first, hashes[1:]) & np.uint64(len(table) - 1)] = 0
    assert {(r["spelt"]["phrase"], r["n"]) for r in rows(1) if r["spelt"]} == {("", 18), ("new", 6), ("york", 3)}
    assert sorted(r["n"] for r in rows(1) if r["key"] is not None) == [3, 3, 3, 3]  # three rare words and "new york"


def test_phrases_of_odd_rows(spark, odd_docs):
    settings = PhraseSettings(least=3, shards=2)
    got = mine_phrases(odd_docs, 5, lang="source", settings=settings).collect()
    assert {r.lang for r in got} == {"s"} and got[0].a >= 3
    assert mine_phrases(odd_docs.where("false"), 5, lang="source", settings=settings).count() == 0
