"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import io
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from inspectra.llm import (
    decontamination,
    inner_products,
    jaccard_join,
    languages,
    packing,
    personal_data,
    repeated_passages,
    set_trie,
    sharding,
    toxicity,
    warc,
)
from inspectra.llm.tables import connected_components
from inspectra.session import fresh_location

DOCS = "doc_id long, text string, score string, row string, spans string"


def _docs(spark, texts):
    """Documents with columns whose names clash with those that operators use themselves."""
    return spark.createDataFrame([(i, t, "s", "r", "x") for i, t in texts], DOCS)


def _prose(seed: int, n: int, vocabulary: int = 4000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Invented rows: copies, a repeated row, nulls, empty, blank, one-word and very long texts."""
    base = _prose(1, 120)
    near = base.split()
    near[60] = "changed"
    rows = [(3, base), (7, base), (7, base), (9, " ".join(near)), (1, None), (2, ""), (4, "  \n\t"), (5, "one"), (6, "ONE"),
            (8, _prose(2, 30_000)), (10, "été à la plage 東京"), (None, base), (11, _prose(3, 50))]
    return _docs(spark, rows)


def _union(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(60)] + [(i, i + 1) for i in range(100, 140)]
    got = connected_components(spark.createDataFrame(edges + [(None, 1)], "a long, b long"))
    assert dict(got.collect()) == _union(edges, {n for e in edges for n in e})


def test_trie_links_what_brute_force_links():
    rng = np.random.default_rng(3)
    base = np.sort(rng.choice(10**6, 90, replace=False)).astype(np.uint64)
    sets = [base[rng.random(90) > 0.14] for _ in range(150)] + [base[:1], base[:1]]
    sizes = np.array([len(s) for s in sets]) + rng.integers(0, 9, len(sets))
    pairs = []
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(np.intersect1d(a, sets[j]))
            if 100 * shared >= 75 * (sizes[i] + sizes[j] - shared):
                pairs.append((i, j))
    expected = _union(pairs, range(len(sets)))
    assert set_trie.link_sets(sets, sizes, 75).tolist() == [expected[i] for i in range(len(sets))]


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 7)  # so that a group is split into blocks
    rng = random.Random(6)
    texts, base = [], _prose(1, 100).split()
    for i in range(40):
        words = [w if rng.random() > 0.02 else "x" for w in base]
        texts.append((i, " ".join(words[: rng.randrange(80, 101)])))
    texts += [(50, "a b"), (51, "A  B"), (52, None), (53, ""), (54, " "), (55, _prose(9, 300))]
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = _union(pairs, sets)
    got = {r[0]: tuple(r)[1:] for r in jaccard_join.near_duplicates(_docs(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), expected[i]) for i in sets}


def test_sets_of_very_different_size_are_not_candidates(spark, monkeypatch):
    # Each text has the beginning of the one before and is twice as long, so no two are similar.
    words = _prose(3, 1_000, 10**9).split()
    texts = [(i, " ".join(words[:n])) for i, n in enumerate((60, 120, 240, 480, 960))]
    found, plain = [], jaccard_join._candidate_groups
    monkeypatch.setattr(jaccard_join, "_candidate_groups", lambda *given: found.append(plain(*given)) or found[0])
    assert sorted(r.component_id for r in jaccard_join.near_duplicates(_docs(spark, texts)).collect()) == [0, 1, 2, 3, 4]
    assert found[0].isEmpty()
    least = jaccard_join.size_classes(3_000, 75)
    for n in range(1, 3_000):
        at = np.searchsorted(least, [n, -(-75 * n // 100)], "right")
        assert at[0] - at[1] <= 1


def test_archives_round_trip(spark):
    pages = [(1, "http://a/ b", "été"), (2, None, "été"), (3, "http://c", None), (4, "http://d", ""), (5, "http://e", "x" * 300_000)]
    folder = fresh_location(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder).collect()
    got = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3), 5: ("response", None)
    }
    assert got[1].payload.decode() == "été" and got[5].payload_bytes == 300_000
    assert got[1].payload_digest == got[2].payload_digest


def test_damaged_archives_are_refused():
    good = warc.record_bytes(1, "http://a", b"payload", None)
    assert [r["payload"] for r in warc.read_records(io.BytesIO(good * 3))] == [b"payload"] * 3
    # Deliberately corrupted for the test: cut short, and with another payload than its digest names.
    changed = zlib.decompress(good, 31).replace(b"\r\n\r\npayload", b"\r\n\r\nPAYLOAD")
    packer = zlib.compressobj(wbits=31)
    for bad in (good[:-9], packer.compress(changed) + packer.flush(), b"no archive"):
        with pytest.raises(warc.DamagedArchive):
            list(warc.read_records(io.BytesIO(bad)))


def test_shards_are_balanced_and_complete(spark, odd):
    rows = sharding.shard_rows(odd, 4).collect()
    assert len(rows) == odd.count()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert {r.size for r in rows if r.doc_id in (1, 2)} == {1}


def test_one_more_shard_keeps_the_other_nodes():
    before, after = sharding.ring(8), sharding.ring(9)
    assert all(b == a or a == 8 for b, a in zip(before, after, strict=True))


def test_packing_patterns_hold_every_piece():
    rng = random.Random(2)
    for capacity in (10, 37, 100):
        counts = {n: rng.randrange(1, 30) for n in rng.sample(range(1, capacity + 1), min(9, capacity))}
        used = defaultdict(int)
        found = packing.patterns(counts, capacity)
        for pattern, times in found:
            assert times > 0 and sum(pattern) <= capacity
            for length in pattern:
                used[length] += times
        assert used == counts
        least = -(-sum(k * n for k, n in counts.items()) // capacity)
        assert least <= sum(times for _, times in found) <= least * 1.5 + 1


def test_packed_documents_are_whole(spark, odd, tokenizer_path):
    rows = packing.pack(odd, tokenizer_path, 256).collect()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = {(r.doc_id, r.piece): r for r in rows}
    for doc_id, text in odd.select("doc_id", "text").collect():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 256)):
            own, r = ids[start : start + 256], pieces[doc_id, piece]
            assert (r.start, r.length, r.ids_crc32) == (start, len(own), zlib.crc32(own.tobytes()))
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for place in places.values():
        end = 0
        for offset, length in sorted(place):
            assert offset == end
            end += length
        assert end <= 256


def test_benchmark_hits_match_brute_force(spark):
    item = _prose(5, 30)
    part = " ".join(item.split()[4:16])
    docs = [(1, f"x y {part} z"), (2, " ".join(item.split()[:9])), (3, f"say HELLO, World now"), (4, None), (5, ""), (6, f"{item} {item}")]
    items = spark.createDataFrame([(10, item), (9, "hello world"), (8, None), (7, "..")], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in decontamination.benchmark_hits(_docs(spark, docs), items).collect()}
    assert got == {1: (15, 12, [10]), 2: (9, 0, []), 3: (4, 2, [9]), 4: (0, 0, []), 5: (0, 0, []), 6: (60, 60, [10])}


def test_personal_data_matches_plain_patterns(spark):
    # Made-up addresses and numbers; 4111 1111 1111 1111 is the usual test card.
    texts = ["mail é a.b@c.de.", "a@b.c_x@d.e", "1.2.3.4.5.6.7.8 and 300.1.1.1", "card 4111 1111 1111 1111, 4111111111111112",
             "+1 (555) 555-0100 or +12", "@@a@b", "", None, "1" * 5000 + "@", "a" * 50_000 + " x@y.zz"]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = [int(x) for x in re.sub("[^0-9]", "", value)]
        luhn = sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(x) < 256 for x in value.split(".")),
                "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r.id: [(s.kind, s.start, s.end) for s in r.spans if s.base] for r in personal_data.personal_spans(docs, "id").collect()}
    for i, text in enumerate(texts):
        found = [(m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(patterns.items())
                 for m in (re.finditer(p, text) if text and len(text) < 4000 else ()) if valid(kind, m[0])]
        expected = [(kind, start, end) for start, _, end, kind in sorted(found)]
        assert got.get(i, []) == (expected if i != 9 else [("email", 50_001, 50_007)])


def test_redaction_changes_only_personal_data(spark):
    docs = _docs(spark, [(1, "Write to a@b.com today"), (2, "nothing"), (3, None), (3, "call +1 (555) 555-0100")])
    got = personal_data.redact(docs)
    assert got.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in got.collect()) == [
        (1, "Write to <email> today"), (2, "nothing"), (3, ""), (3, "call <phone>")
    ]


def test_long_access_keys_are_redacted(spark):
    # Made-up keys of 40 and 600 characters.
    keys = ["eyJ" + "".join(random.Random(n).choices("abcXYZ0189_-", k=n - 3)) for n in (40, 600)]
    docs = _docs(spark, [(i, f"token: {key} end") for i, key in enumerate(keys)])
    assert {r.text for r in personal_data.redact(docs).collect()} == {"token: <secret> end"}


def test_repeated_passages_stay_once(spark):
    passage = "The first long sentence of it says this and that. The second one goes on for a while longer."
    docs = [(2, f"Own start. {passage} Own end."), (1, f"{passage} Other."), (3, None), (4, ""), (5, "Alone here.")]
    got = {r.doc_id: r.text for r in repeated_passages.drop_repeated_passages(_docs(spark, docs)).collect()}
    assert got == {1: f"{passage} Other.", 2: "Own start. Own end.", 3: None, 4: "", 5: "Alone here."}


def test_repeated_short_sentences_stay_once(spark):
    passage = "".join(f"Line {i}\n" for i in range(40)) + "End.\n"
    docs = [(1, f"{passage}Other words here.\n"), (2, f"Own start.\n{passage}Own end."), (3, "Same.\n" * 15), (4, "Too short. To count.")]
    got = {r.doc_id: r.text for r in repeated_passages.drop_repeated_passages(_docs(spark, docs)).collect()}
    assert got == {1: docs[0][1], 2: "Own start.\nOwn end.", 3: "Same.\n" * 12, 4: docs[3][1]}


def test_repeated_passages_within_long_sentences_are_found(spark):
    # Made-up text without sentence ends; each passage stands at another distance from the start of its sentence.
    passages = [_prose(100 + i, 50) for i in range(24)]
    docs = [(i, f"{_prose(200 + i, 5)} {p} {_prose(300 + i, 30)}") for i, p in enumerate(passages)]
    docs += [(100 + i, f"{_prose(400 + i, 6 + i)} {p} {_prose(500 + i, 20)}") for i, p in enumerate(passages)]
    got = {r.doc_id: r.text.split() for r in repeated_passages.drop_repeated_passages(_docs(spark, docs)).collect()}
    for i, text in docs:
        words = len(text.split()) - len(got[i])
        assert words == 0 if i < 100 else 50 - 2 * repeated_passages.SENTENCE_WORDS < words <= 50


def test_largest_products_match_brute_force(spark):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-3, 4, (300, 6))
    matrix[40:90] = matrix[40]  # ties
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(matrix.tolist())], "vec_id long, vector array<long>")
    got = inner_products.top_inner_products(vectors, vectors.where("vec_id % 50 = 0")).collect()
    expected = []
    for q in range(0, 300, 50):
        scores = matrix @ matrix[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]
        expected += [(q, k + 1, i, int(scores[i])) for k, i in enumerate(best)]
    assert sorted(map(tuple, got)) == expected


def test_unusable_vectors_take_no_part(spark):
    rows = [(1, [0.5, 1.0]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [-0.001, 0.0])]
    got = inner_products.quantized(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert {r.vec_id: r.vector for r in got.collect()} == {1: [128, 256], 6: [-1, 0]}


def test_toxicity_learns_from_labels(spark):
    # Invented texts; "grumblefax" stands for an insult.
    texts = [(i, _prose(i, 60, 300) + (" you grumblefax" if i % 3 == 0 else "")) for i in range(240)] + [(900, None), (901, "")]
    docs = _docs(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(160)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    held_out = range(160, 240)
    assert np.mean([(got[i] >= 0.5) == (i % 3 == 0) for i in held_out]) > 0.95
    assert got[900] == got[901] and 0 <= got[900] < 0.5


@pytest.mark.parametrize("labels", [[], [(900, 1), (901, 0)], [(i, 1) for i in range(20)]])
def test_labels_that_teach_nothing_remove_no_document(spark, tmp_path, labels):
    docs = _docs(spark, [(i, _prose(i, 30)) for i in range(20)] + [(20, None), (21, "")])
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(22))


def test_stages_decide_by_row_not_by_id(spark, tmp_path):
    one, two, item = _prose(1, 40), _prose(2, 40), _prose(3, 40)
    docs = _docs(spark, [(5, one), (5, two), (3, one), (None, two), (None, item), (7, f"{item} more"), (8, None), (8, "")])
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = lambda df: sorted(((r.doc_id, r.text) for r in df.collect()), key=str)
    distinct = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert distinct.columns == docs.columns
    assert rows(distinct) == sorted([(3, one), (5, two), (7, f"{item} more"), (8, None), (8, "")], key=str)
    clean = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert rows(clean) == sorted([(5, one), (5, two), (3, one), (None, two), (8, None), (8, "")], key=str)


def test_shuffled_rows_keep_their_own_payloads_and_spans(spark):
    # Made-up pages and addresses.
    # The rows come in another order each time they are read.
    rows = spark.range(6_000).withColumn("place", F.expr("reflect('java.lang.Math', 'random')")).orderBy("place")
    pages = rows.select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.concat(F.lit("p"), F.expr("id DIV 2")).alias("html"))
    folder = fresh_location(spark, "archives")
    warc.write_archives(pages, folder).collect()
    records = warc.read_archives(spark, folder)
    assert records.where("record_type = 'response'").select("payload").distinct().count() == 3_000
    assert records.where("record_type = 'revisit' AND refers_to = page_id - 1").count() == 3_000
    texts = rows.select("id", F.concat(F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")), F.lit(" a"), "id", F.lit("@b.org end")).alias("text"))
    redacted = personal_data.redact(texts)
    assert redacted.where("text <> concat(repeat('x', int(id % 50)), ' <email> end')").count() == 0


def test_the_pipeline_keeps_a_score_column_and_clean_documents(spark, tmp_path, tokenizer_path):
    # Invented texts; "grumblefax" stands for an insult, and the address is made up.
    toxic = [(i, _prose(i, 60) + " you grumblefax" * (i % 2)) for i in range(80)]
    item = _prose(901, 40)
    near = _prose(902, 200)
    docs = [*toxic, (100, near), (101, f"{near} more"), (102, f"{_prose(903, 60)} {item}"), (103, f"{_prose(904, 60)} me@made-up.org"), (104, None)]
    table = spark.createDataFrame([(i, t, "en", "s", 0, f"own {i}") for i, t in docs],
                                  "doc_id long, text string, lang string, source string, n_chars long, score string")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    table.where("doc_id < 80").selectExpr("doc_id", "int(doc_id % 2) AS toxic").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.schema == table.schema, name
    rows = {r.doc_id: r for r in kept.collect()}
    assert set(rows) == {*range(0, 80, 2), 100, 103, 104}
    assert all(r.score == f"own {i}" for i, r in rows.items())
    assert rows[103].text.endswith(" <email>")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(rows)


def test_languages_of_words_and_documents(spark):
    # Two invented languages.
    rng = random.Random(8)
    make = lambda parts, n: " ".join("".join(rng.choices(parts, k=3)) for _ in range(n))
    one, two = ["ka", "to", "mi"], ["sch", "ung", "ert"]
    rows = [(i, make(one if i % 2 else two, 40), "aa" if i % 2 else "bb") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.train(docs)
    new = [(1, make(one, 30)), (2, make(two, 30)), (3, make(one, 30) + " " + make(two, 10)), (4, None), (5, "123 ."), (6, "")]
    got = {r.doc_id: r for r in languages.label_languages(_docs(spark, new), model).collect()}
    assert [got[i].lang_pred for i in range(1, 7)] == ["aa", "bb", "aa", "und", "und", "und"]
    assert abs(got[3].shares["bb"] - 0.25) < 0.1


def test_one_long_text_does_not_end_the_training_samples(spark):
    # Invented texts; "grumblefax" stands for an insult.
    rows = [(i, _prose(i, 40, 300) + " you grumblefax" * (i % 2), "ab"[i % 2]) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    first = docs.orderBy(F.xxhash64("doc_id")).first().doc_id
    docs = docs.withColumn("text", F.when(F.col("doc_id") == first, F.repeat(F.lit("long "), 2_100_000)).otherwise(F.col("text")))
    assert languages.train(docs).weights.any()
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    assert toxicity.train(docs, labels).weights.any()


def test_empty_tables_give_empty_results(spark):
    docs = _docs(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    for result in (
        jaccard_join.near_duplicates(docs),
        sharding.shard_rows(docs),
        decontamination.benchmark_hits(docs, items),
        personal_data.redact(docs),
        repeated_passages.drop_repeated_passages(docs),
        toxicity.score(docs, toxicity.train(docs, labels)),
        inner_products.top_inner_products(vectors, vectors),
        languages.label_languages(docs, languages.train(docs.withColumn("lang", F.lit("aa")))),
    ):
        assert result.count() == 0
