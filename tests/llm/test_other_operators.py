"""URL rules, source mixing, token ids, neighbours and the pipeline on small made-up rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from cellvet.llm import jobs, mixing, neighbours, pieces, url_rules


def test_url_rules_match_brute_force(spark):
    rng = random.Random(1)
    parts = ["com", "example", "www", "net", "a", "EXAMPLE"]
    urls = [None, "", "no scheme", "x://", "x://com", "x://com/", "x://a/b.com/en/", "x://net/es/" + "é" * 50_000, "a://net?x=://com/"]
    for _ in range(300):
        host = ".".join(rng.choice(parts) for _ in range(rng.randint(1, 4)))
        urls.append(f"h://{host}/{rng.choice(['', 'en', 'en/', 'es/1', 'fr/x?y', 'EN/'])}{rng.choice(['', '#t', '?q'])}")
    rules = [(r.name.partition("/")[0], "/" + r.name.partition("/")[2], r.verdict) for r in jobs.CRAWL_RULES]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, Rule string")
    for row in url_rules.judge_urls(pages, jobs.CRAWL_RULES).collect():
        rest = (row.url or "").partition("://")[2].partition("#")[0].partition("?")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fit = [(len(h + p), h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, *max(fit, default=(0, None, "allow"))[1:])


@pytest.mark.parametrize("glob, fits, fails", [
    ("a*c", ["ac", "abbc", "acc"], ["a/c", "ab", "bac"]), ("a**c", ["a/c", "ac"], ["a/"]), ("?", ["é", "x"], ["", "xy"]),
    (r"\*?*", ["*a", "*é/"[:2]], ["ab", "*"]), ("", [""], ["a"]), ("x" * 200 + "*", ["x" * 201], ["x" * 199]),
])
def test_globs(glob, fits, fails):
    texts = [t.encode() for t in fits + fails]
    ends = np.cumsum([len(t) for t in texts])
    got = url_rules.GlobAutomaton(["zz", glob]).match(np.frombuffer(b"".join(texts) + b"\0", np.uint8), ends - [len(t) for t in texts], ends)
    assert got[:, 1].tolist() == [True] * len(fits) + [False] * len(fails)


def test_shares_stop_at_their_caps():
    assert mixing.share_out([100, 100, 100], [3, 1, 2], 450, 2) == [200, pytest.approx(250 / 3), pytest.approx(500 / 3)]
    assert mixing.share_out([0, 10], [1, 1], 15, 2) == [0, 15]
    assert mixing.share_out([], [], 0, 2) == []


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(2)
    rows = [(i, "w " * int(rng.paretovariate(1.2) * 5), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs.repartition(7), (3, 1, 2))
    for r in mix.groupBy("source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect():
        assert abs(r.taken - r.target) <= 0.001 * r.target + 10
    again = {(r.doc_id, r.copies) for r in mixing.mix_sources(docs.repartition(3), (3, 1, 2)).collect()}
    assert again == {(r.doc_id, r.copies) for r in mix.collect()} and len(again) == len(rows)
    taken = mixing.take_mix(docs, (3, 1, 2))
    assert taken.columns == docs.columns and taken.count() == mix.agg(F.sum("copies")).first()[0]


def test_draw_in_many_blocks_keeps_totals(spark):
    rows = spark.range(4000).selectExpr("0 grp", "id row_id", "id % 97 size", "0.3D p", "abs(xxhash64(id)) draw")
    got = mixing.balanced_draw(rows, block=50).agg(F.sum("p"), F.sum(F.col("p") * F.col("size")), F.count("*")).first()
    want = rows.agg(F.sum(F.col("p") * F.col("size"))).first()[0]
    assert got[2] == 4000 and abs(got[0] - 1200) <= 2 and abs(got[1] - want) <= 100


def test_mix_of_odd_rows(odd_docs):
    mix = mixing.mix_sources(odd_docs, (3, 1, 2))
    assert mix.count() == odd_docs.count() and mix.where("copies > 2 or copies is null").count() == 0
    assert mixing.mix_sources(odd_docs.where("false"), (1,)).count() == 0


def test_ids_are_the_original_library_s(spark, odd_docs):
    model = jobs.piece_model()
    encoded = pieces.encode_texts(odd_docs, model, lossless="size")
    rows = pieces.decode_ids(encoded, model, into="back").select("text", "token_ids", "size", "back").collect()
    original = SentencePieceProcessor(model_proto=model)
    for row in rows:
        assert row.size and row.back == row.text and row.token_ids == (None if row.text is None else original.encode(row.text))
    # ids that no text gives: bytes that are no UTF-8
    for ids in ([3 + 0xC3, 3 + 0x41], [3 + 0xE2, 3 + 0x82, 300], [1, 300, 0, 3 + 0xFF]):
        assert pieces.PieceCodec(model).decode(ids) == original.decode(ids)


def test_unigram_model_gives_the_same_ids():
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()  # a tiny made-up model
    marks = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)] + [(f"<0x{b:02X}>", 0.0, 6) for b in range(256)]
    words = [("▁", -3.0), ("▁a", -2.0), ("ab", -2.5), ("b", -4.0), ("a", -4.1), ("c", -4.2), ("▁abc", -5.0), ("bc", -3.3)]
    for piece, score, kind in marks + [(w, s, 1) for w, s in words]:
        model.pieces.add(piece=piece, score=score, type=kind)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, True
    model.normalizer_spec.name, model.normalizer_spec.remove_extra_whitespaces = "identity", True
    data = model.SerializeToString()
    pieces.PieceCodec(data).check_parity(data, ["abc ab  c", " a b ", "aabbcc", "é a", ""])


def test_neighbours_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(1500, 24)).astype(np.float32)
    x[500:900] = x[500]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] * 24), (None, x[0].tolist()), (9005, []), (0, x[0].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0"), 20).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert sorted(got) == list(range(0, 1500, 20))
    hits = 0
    full = x.astype(float)
    for q, found in got.items():
        score = full @ full[q]
        best = [i for i in np.lexsort((np.arange(1500), -np.round(score, 9))) if i != q][:20]
        found.sort()
        assert [f[0] for f in found] == list(range(1, 21)) and len({f[1] for f in found}) == 20
        assert all(abs(score[i] - s) < 1e-9 for _, i, s in found)
        hits += len({i for _, i, _ in found} & set(best))
    assert hits / 20 / len(got) >= 0.9
    longer = table.union(spark.createDataFrame([(9006, [9.0] * 25)], table.schema))  # one malformed vector
    again = neighbours.nearest(longer, longer.where("vec_id = 0"), 20).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in again] == got[0]
    few = table.where("vec_id < 5")
    assert neighbours.nearest(few, few.where("vec_id = 0"), 20).count() == 4
    assert neighbours.nearest(few.where("false"), few, 20).count() == 0


def test_pipeline_stages(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    out, columns = corpus_pipeline.run(spark, sf_small), docs.columns
    assert out.where("lossless").count() == out.count() > 0
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_small)
        assert docs.columns == columns
