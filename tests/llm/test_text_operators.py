"""Text operators against brute-force versions, on small made-up documents and on odd rows."""

import glob
import hashlib
import math
import random
import re
from collections import Counter

import pytest
import xxhash

from cellvet.llm import backoff, byte_repeats, line_runs, repetition, shards, simhash

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed, n=60):
    """Documents of random words that share passages, with near copies and repeated lines."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    passages = [" ".join(word() for _ in range(rng.randint(5, 60))) for _ in range(8)]
    texts = []
    for _ in range(n):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(word() for _ in range(rng.randint(1, 40))) for _ in range(rng.randint(1, 8))]
        texts.append(rng.choice(["\n", " ", "\n\n"]).join(parts))
    return texts + [t.replace("a", "b", 1) for t in texts[:10]] + texts[:3]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)


def test_repeated_bytes_match_brute_force(spark):
    texts = made_up_texts(1) + ["z" * 900, "ab" * 300]
    length = 48
    data = [t.encode() for t in texts]
    places = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    for batches in (1, 5):
        rows = byte_repeats.cut_repeated_bytes(frame(spark, texts), length, batches).collect()
        assert len(rows) == len(texts)
        for row in rows:
            text = data[row.doc_id]
            gone = {i + k for i in range(len(text) - length + 1) if places[text[i : i + length]] > 1 for k in range(length)}
            assert bytes(row.rest) == bytes(c for i, c in enumerate(text) if i not in gone)
            assert {i for a, b in row.spans for i in range(a, b)} == gone
            assert all(a[1] < b[0] for a, b in zip(row.spans, row.spans[1:]))


def test_repeated_bytes_of_odd_rows(spark, odd_docs):
    rows = byte_repeats.cut_repeated_bytes(odd_docs, 40).collect()
    assert len(rows) == odd_docs.count()
    assert all(not row.rest for row in rows if row.doc_id == 4), "repeated rows are cut whole"
    assert byte_repeats.cut_repeated_bytes(odd_docs.where("false")).count() == 0


def test_levels_of_the_byte_index_merge_by_default(spark, monkeypatch, scratch_dir):
    monkeypatch.setattr(byte_repeats, "scratch_path", lambda spark, name: f"{scratch_dir}/{name}")
    assert byte_repeats.cut_repeated_bytes(frame(spark, made_up_texts(3)), 48).count() == len(made_up_texts(3))
    batches = len(glob.glob(f"{scratch_dir}/*/suffixes/batch=*"))
    assert len(glob.glob(f"{scratch_dir}/*/level-*")) > batches > 2


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(7)  # made-up lines, many of them short or blank
    short = ["\n".join(rng.choice(["}", "", "ab", " c d ", "12345", "one two", "a longer line", "é" * 9, "\t"]) for _ in range(12)) for _ in range(40)]
    texts = made_up_texts(2) + short
    for min_chars in (1, 6, 10, 25, 300):
        seen, want = set(), []
        for text in texts:
            lines, cut = text.split("\n"), set()
            full = [i for i, line in enumerate(lines) if WORDS.search(line)]
            for a in range(len(full)):
                for b in range(a, len(full)):  # every run, whatever its length
                    run = tuple(lines[i] for i in full[a : b + 1])
                    if sum(len(line.strip(" \t")) for line in run) >= min_chars:
                        cut |= set(range(full[a], full[b] + 1)) if run in seen else set()
                        seen.add(run)
            want.append("\n".join(line for i, line in enumerate(lines) if i not in cut))
        got = line_runs.drop_repeated_lines(frame(spark, texts), min_chars).collect()
        assert [r.text for r in sorted(got, key=lambda r: r.doc_id)] == want


def test_short_boilerplate_lines_go(spark):
    # made-up pages: a short line, a line without spaces, two short lines in a row, a lone bracket
    notes = ["All rights reserved.", "版权所有未经许可不得转载", "Home\nAbout", "}"]
    texts = [f"page {i} says this\n{note}\nand ends like {i}" for i, note in enumerate(notes * 2)]
    got = sorted(line_runs.drop_repeated_lines(frame(spark, texts)).collect(), key=lambda r: r.doc_id)
    assert [r.n_lines_cut for r in got] == [0, 0, 0, 0, 1, 1, 0, 0]
    longer = [t.replace("About", "About us") for t in texts]
    got = sorted(line_runs.drop_repeated_lines(frame(spark, longer)).collect(), key=lambda r: r.doc_id)
    assert [r.n_lines_cut for r in got] == [0, 0, 0, 0, 1, 1, 2, 0]


def test_repeated_lines_of_odd_rows(odd_docs):
    got = line_runs.drop_repeated_lines(odd_docs)
    assert got.columns == [*odd_docs.columns, "n_lines_cut"]
    rows = [(r.doc_id, r.text) for r in got.collect()]
    assert len(rows) == odd_docs.count() and (1, None) in rows
    assert rows.count((4, "")) == 2 and (5, "") in rows, "the row without id comes first and keeps the line"


def simhash_by_hand(text, n):
    words = WORDS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("distance", [0, 3, 5])
def test_near_duplicate_groups_match_brute_force(spark, odd_docs, distance):
    texts = made_up_texts(3) + [None, "", " ", "Two Words", "two words"]
    prints = [simhash_by_hand(t, 3) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:  # the smallest id spreads over links until nothing changes
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= distance) for p in prints]
    got = {r.doc_id: r for r in simhash.near_duplicates(frame(spark, texts), 3, distance).collect()}
    assert [got[i].fp % (1 << 64) for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == group
    kept = simhash.drop_near_duplicates(frame(spark, texts), 3, distance).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(group))


def test_near_duplicates_of_odd_rows(odd_docs):
    assert simhash.near_duplicates(odd_docs).count() == odd_docs.count()
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.where("doc_id = 4").count() == 1
    assert simhash.near_duplicates(odd_docs.where("false")).count() == 0


def test_anchors_cover_every_half():
    rng = random.Random(4)
    masks = simhash.anchor_masks(2)
    syndrome = lambda v: __import__("functools").reduce(lambda a, b: a ^ b, (b for b in range(32) if v >> b & 1), 0)
    for _ in range(300):
        a = rng.getrandbits(32)
        b = a ^ 1 << rng.randrange(32)
        meet = [{v ^ int(m) for m in masks[syndrome(v)]} for v in (a, b)]
        assert all(syndrome(c) == 0 for c in meet[0]) and meet[0] & meet[1]


def test_language_scores_match_brute_force(spark, odd_docs):
    texts = [t.encode() for t in made_up_texts(5)] + [b"", b"one"]
    order, discount = 3, 0.4
    own = [Counter(tuple(w[i : i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1)) for w in map(bytes.split, texts)]
    total = sum(own, Counter())
    n_words = sum(len(t.split()) for t in texts)
    settings = backoff.BackoffSettings(order, discount, part_bytes=3000)
    got = {r.doc_id: r for r in backoff.score_documents(frame(spark, [t.decode() for t in texts]), settings).collect()}
    for d, text in enumerate(texts):
        words, score = text.split(), 0.0
        others = lambda gram: total[gram] - own[d][gram] if gram else n_words - len(words)
        for i in range(len(words)):
            grams = [tuple(words[i - n + 1 : i + 1]) for n in range(min(order, i + 1), 0, -1)]
            at = next((k for k, g in enumerate(grams) if others(g) > 0), None)
            score += math.log(discount ** len(grams) / others(())) if at is None else math.log(
                discount**at * others(grams[at]) / others(grams[at][:-1])
            )
        assert got[d].n_words == len(words) and math.isclose(got[d].log_score, score, rel_tol=1e-9, abs_tol=1e-9)
    assert backoff.score_documents(odd_docs).count() == odd_docs.count()
    assert backoff.score_documents(odd_docs.where("false")).count() == 0


def test_language_scores_of_parts_without_words(spark):
    rows = [(i, None) for i in range(9)] + [(10 + i, "a long text of common words " * 2000) for i in range(3)]
    few = backoff.BackoffSettings(part_bytes=20_000)
    got = {r.doc_id: r for r in backoff.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), few).collect()}
    assert all((got[i].n_words, got[i].log_score) == (0, 0.0) for i in range(9))
    assert all(got[10 + i].n_words == 12_000 and got[10 + i].log_score < 0 for i in range(3))


def test_repetition_measures_match_brute_force(spark, odd_docs):
    texts = made_up_texts(6) + [" ".join("a b c d e f g h i j k l".split() * 4), "x " * 60, "a#b $\n\n a#b $"]
    got = {r.doc_id: r.quality for r in repetition.judge_repetition(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = WORDS.findall(text)
        n = len(words)
        windows = Counter(tuple(words[k : k + 3]) for k in range(n - 2))
        shared = lambda a, b: next((k for k in range(n) if max(a, b) + k >= n or words[a + k] != words[b + k]), n)
        longest = [max([shared(a, b) for b in range(n) if b != a], default=0) for a in range(n)]
        span = {a + k for a in range(n) if longest[a] >= 10 for k in range(longest[a])}
        twice = {k + j for k in range(n - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        full = [line for line in text.split("\n") if WORDS.search(line)]
        q = got[i]
        assert (q.n_words, q.word_chars, q.n_symbols) == (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (q.n_dup_lines, q.n_repeat_words) == (len(full) - len(set(full)), len(twice))
        assert q.n_span_words == len(span) and q.longest_repeat == (max(longest) if twice else 0)
        assert q.base_failed == (n < 50 or 100 * len(twice) > 50 * n) and (q.kept is False or not q.base_failed)
    assert repetition.judge_repetition(odd_docs, into="size").where("size.kept is null").count() == 0


def test_pasted_passages_are_rejected(spark):
    def pasted(*lengths):
        """1,000 made-up words in which passages of these lengths stand twice."""
        words = [f"w{i}" for i in range(1000 - sum(lengths))]
        return " ".join(words + [w for k, n in enumerate(lengths) for w in words[100 * k : 100 * k + n] + [f"end{k}"]])

    # a long passage; many short ones; one that covers little but is long by itself; two that may stay
    texts = [pasted(200), pasted(*[20] * 6), pasted(45), pasted(20, 20)]
    got = {r.doc_id: r.quality for r in repetition.judge_repetition(frame(spark, texts)).collect()}
    assert not any(q.base_failed for q in got.values())
    assert [got[i].kept for i in range(4)] == [False, False, False, True]


def test_shards_fit_and_keep_all_rows(spark):
    # one row makes up two thirds of the table, another is larger than a shard by itself
    rows = [(7, 10)] * 2000 + [(i, i % 50) for i in range(1000)] + [(5000, 900), (None, None)]
    table = spark.createDataFrame(rows, "id long, n long").repartition(3)
    got = shards.assign_shards(table, 500, "n").collect()
    assert Counter((r.id, r.n) for r in got) == Counter(rows)
    held = Counter()
    for r in got:
        held[r.shard] += r.n or 0
    assert all(held[r.shard] == r.shard_bytes for r in got)
    assert [b for b in held.values() if b > 500] == [900]
    names = sorted(held)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:])), "no shard lies within another"
    for bucket in {name[:end] for name in names for end in range(len(name))}:
        assert sum(n for name, n in held.items() if name.startswith(bucket)) > 500, "only oversized buckets split"
    assert {r.shard for r in shards.assign_shards(table, 10**9, "n").collect()} == {""}
    assert shards.assign_shards(table.where("false"), 10, "n").count() == 0


def test_written_shards_read_back(spark, scratch_dir):
    table = spark.range(500).selectExpr("id", "10L n")
    for limit in (900, 10_000):  # several shards, and a single one
        shards.write_shards(table, f"{scratch_dir}/{limit}", limit, "n")
        back = shards.read_shards(spark, f"{scratch_dir}/{limit}", table.schema)
        assert sorted(map(tuple, back.select("id", "n").collect())) == [(i, 10) for i in range(500)]
        assert all(row["count"] * 10 <= limit for row in back.groupBy("shard").count().collect())


def test_digest_of_rest_is_of_remaining_bytes(spark):
    text = "0123456789" * 5
    docs = spark.createDataFrame([(1, text + "!"), (2, "?" + text)], "doc_id long, text string")
    left = {r.doc_id: hashlib.sha256(r.rest).hexdigest() for r in byte_repeats.cut_repeated_bytes(docs, 50).collect()}
    assert left == {1: hashlib.sha256(b"!").hexdigest(), 2: hashlib.sha256(b"?").hexdigest()}
