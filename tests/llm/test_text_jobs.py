"""Text and vector jobs on small made-up rows, against brute force."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tidemark.llm import decontamination, language_id, line_dedup, lm_scoring, packing, sharding, simhash, token_ids
from tidemark.llm import substring_dedup, toxicity, vector_search
from tidemark.llm.components import components
from tidemark.llm.token_ids import WordEncoder

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _texts(seed: int, n: int, words: int = 40) -> list[str]:
    """Made-up texts of random words, some of them near copies of the one before."""
    rng, out = random.Random(seed), []
    for i in range(n):
        if i % 3 == 2:
            text = out[-1].split(" ")
            text[rng.randrange(len(text))] = "changed"
        else:
            text = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(1, words))]
        out.append(" ".join(text))
    return out


ODD = [None, "", " \n\t ", "One", "one", "é\x00 ü", "x " * 5000, "A b\nc", "A b\nc"]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], SCHEMA)


def test_line_dedup_keeps_the_first_passage(spark):
    passage = "alpha\nbeta\ngamma\ndelta"
    docs = _docs(spark, [passage, f"own\n{passage}\nend", "alpha\nbeta", "a\na\na\na\na\na\na", None, "", passage])
    out = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs.withColumnRenamed("source", "pos")).collect()}
    assert [out[i].text for i in range(7)] == [passage, "own\nend", "alpha\nbeta", "a\na\na", None, "", ""]
    assert [out[i].n_removed for i in range(7)] == [0, 4, 0, 4, 0, 0, 4]
    assert out[1].pos == "s"


def test_line_dedup_treats_repeated_rows_alike_and_takes_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc", "x"), (1, "a\nb\nc", "x"), (None, "d\ne\nf", None)], SCHEMA)
    assert sorted(r.text for r in line_dedup.remove_repeated_lines(docs).collect()) == ["a\nb\nc", "a\nb\nc", "d\ne\nf"]
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0


def _fingerprint(text, n=3):
    """The definition, bit by bit."""
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_groups_match_all_pairs(spark):
    texts = _texts(3, 150, 400) + ODD
    out = {r.doc_id: r for r in simhash.near_duplicates(_docs(spark, texts)).collect()}
    fps = [_fingerprint(t) for t in texts]
    assert [out[i].fp % 2**64 for i in range(len(texts))] == fps
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(fps):
            for j, b in enumerate(fps):
                if (a ^ b).bit_count() <= 2:
                    root[i] = root[j] = min(root[i], root[j])
    assert [out[i].component_id for i in range(len(texts))] == root
    assert len(set(root)) < len(texts) - 3


def test_posting_lists_link_close_fingerprints(spark):
    rng = np.random.default_rng(5)
    fps = rng.integers(0, 1 << 63, 40, np.uint64)
    for bits in ((0,), (63,), (3, 40), (8, 9)):
        near = fps[: len(fps) // 2] ^ np.uint64(sum(1 << b for b in bits))
        for a, b in zip(fps, near):
            shared = (np.array([a ^ b]).view(np.uint8) == 0).sum()
            assert shared >= 6


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in components(links).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}
    assert components(links.limit(0)).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_substring_dedup_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(rng.randrange(40, 300))) for _ in range(30)]
    for _ in range(40):  # passages of 45 to 120 words copied into other texts
        a, b = rng.sample(range(30), 2)
        words, n = texts[a].split(), rng.randrange(45, 120)
        at = rng.randrange(max(1, len(words) - n))
        texts[b] += " " + " ".join(words[at : at + n]) + " own" + str(rng.random())
    texts += ODD + [texts[0], "same " * 200, "same " * 120]
    first, expected = {}, []
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        covered = [False] * len(words)
        for p in range(len(words) - 49):
            if first.setdefault(tuple(words[p : p + 50]), i) < i:
                covered[p : p + 50] = [True] * 50
        kept = b" ".join(w for w, c in zip(words, covered) if not c).decode()
        expected.append((i, kept, len(words), sum(covered)))
    found = substring_dedup.remove_repeats(_docs(spark, texts)).collect()
    assert sorted(map(tuple, found)) == expected


def test_token_ids_match_the_tokenizer(tokenizer):
    texts = ["Don't. he's, it'll 'tis ?!. (a.b) <|endoftext|> x", "ΣΑΣ İ ﬁ. 日本語。 \x85a é.́ 12.5km", "", "a " * 300]
    encoder = WordEncoder(tokenizer)
    for text, ids in zip(texts, encoder.encode([t.encode() for t in texts])):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_a_full_encoder_keeps_the_words_it_met_first(tokenizer, monkeypatch):
    monkeypatch.setattr(token_ids, "MAX_WORDS", 40)
    encoder = WordEncoder(tokenizer)
    encoder.encode([b"the common words"])
    for i in range(9):
        text = " ".join(f"rare{i}x{j}" for j in range(9))
        (ids,) = encoder.encode([text.encode()])
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(encoder.ids) <= 40 and {"the", "common", "words"} <= {*encoder.ids}


def test_packing_is_gapless_and_tight(spark, tokenizer):
    docs = _docs(spark, _texts(4, 60, 90) + ODD)
    rows = packing.pack(docs, tokenizer, size=256, with_ids=True).collect()
    assert len({(r.doc_id, r.piece) for r in rows}) == len(rows)
    sequences: dict = {}
    for r in rows:
        assert r.length == len(r.ids) and (r.piece == 0 or r.start == 256 * r.piece)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 256
    assert len(sequences) <= -(-sum(r.length for r in rows) // 256) + 2
    assert packing.pack(docs.limit(0), tokenizer).count() == 0


def test_shards_have_the_least_largest_size():
    rng = random.Random(6)
    for _ in range(50):
        sizes = [rng.randrange(1, 30) for _ in range(9)]
        cuts = sharding.minimax_cuts(sizes, 3)
        largest = max(sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, 9]))
        best = min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a in range(1, 9) for b in range(a, 10))
        assert largest == best and len(cuts) <= 2


def test_sharding_keeps_equal_texts_together(spark):
    texts = _texts(8, 200) + ["copy"] * 50 + ODD
    rows = sharding.shard_documents(_docs(spark, texts), shards=4).collect()
    assert len(rows) == len(texts)
    places: dict = {}
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 1
        places.setdefault(texts[r.doc_id] or "", set()).add(r.shard)
    assert all(len(p) == 1 for p in places.values())
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_other_shards_are_even_beside_a_hot_text(spark):
    texts = _texts(8, 3000, 60)
    hot = "hot " * (sum(len(t) for t in texts) // 4 // 40)  # forty copies of it hold half of all bytes
    rows = sharding.shard_documents(_docs(spark, texts + [hot] * 40), shards=16).groupBy("shard").agg({"size": "sum"}).collect()
    sizes = sorted(r[1] for r in rows)
    assert len(sizes) == 16 and sizes[-1] > sum(sizes[:-1]) / 2
    assert sizes[-2] - sizes[0] <= max(len(t) + 1 for t in texts)


def test_cuts_leave_no_shard_needlessly_small():
    rng = random.Random(7)
    for _ in range(50):
        sizes = [rng.randrange(1, 30) for _ in range(9)]
        shares = lambda cuts: [sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, 9])]
        every = [shares((a, b)) for a in range(10) for b in range(a, 10)]
        assert (max(got := shares(sharding.minimax_cuts(sizes, 3))), -min(got)) == min((max(e), -min(e)) for e in every)


def test_questions_are_found_with_other_numbers_and_names(spark):
    # made-up questions
    asked = "On market day the farmer Tom sold 12 apples to Ann and then Tom gave 12 pears to his old neighbour"
    benchmark = spark.createDataFrame([(7, asked), (8, "too short"), (9, None)], "item_id long, text string")
    other = asked.replace("Tom", "Bob").replace("12", "35")
    mixed = other.replace("35 pears", "40 pears")
    texts = [f"before {asked} after", f"Some words. {other}", f"Some words. {mixed}", "nothing of the kind", None, ""]
    found = decontamination.find_questions(_docs(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id): r.n_changed > 0 for r in found} == {(0, 7): False, (1, 7): True}
    left = decontamination.without_questions(_docs(spark, texts), benchmark)
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 4, 5]


def test_short_and_half_questions_are_found_at_any_place(spark):
    # made-up questions
    short, tiny = "Which river has the most bridges?", "Who painted it?"
    long = "Every morning the baker Tom carried 12 loaves up the hill and past the mill where his sister Ann gave them to 9 hungry boys"
    benchmark = spark.createDataFrame([(1, short), (2, tiny), (3, long), (4, "12")], "item_id long, text string")
    half = "Every morning the baker Tom carried 12 loaves up the hill and past the mill"
    texts = [f"{'so ' * i}{short} they said" for i in range(4)] + ["And who painted it then", "who painted this"]
    texts += [f"{half} until one day our cousin Bob ran off to 12 other towns", f"{half} where Tom", "about 13 of them"]
    found = {(r.doc_id, r.item_id) for r in decontamination.find_questions(_docs(spark, texts), benchmark).collect()}
    assert found - {(6, 4), (7, 4)} == {(0, 1), (1, 1), (2, 1), (3, 1), (4, 2), (6, 3), (7, 3)}


def test_toxicity_learns_insults(spark):
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randrange(90)}x" for _ in range(30)) + (f" you grumpf{rng.randrange(9)}" if i % 4 == 0 else "") for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 200, 2)] + [(1, None)], "doc_id long, toxic int")
    docs = _docs(spark, texts + ODD)
    rows = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.learn(docs, labels)).collect()}
    assert all((rows[i] >= 0.5) == (i % 4 == 0) for i in range(200))
    assert all(0 <= rows[i] < 0.5 for i in range(200, 200 + len(ODD)))


def test_only_near_copies_with_the_same_label_are_merged(spark):
    rng = random.Random(4)
    passage = " ".join(f"p{i}" for i in range(30))  # shared by all texts
    texts = [f"{passage} " + " ".join(f"w{rng.randrange(5000)}" for _ in range(60)) for _ in range(40)]
    rows = [(t, i % 2) for i, t in enumerate(texts)]
    copies = [(texts[0] + f" more{i}", 0) for i in range(20)] + [(texts[0] + " other", 1), (texts[1], 1)]
    left = sorted(map(tuple, toxicity._without_copies(spark.createDataFrame(rows + copies, "text string, toxic int")).collect()))
    assert len(left) == 41 and (texts[0] + " other", 1) in left
    assert set(rows[1:]) <= set(left)


def test_language_is_that_of_the_shortest_code(spark):
    words = {"aa": "the and ing that with", "bb": "der und ung dass mit"}
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=12)), lang) for i in range(60) for lang in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame(rows + [(90, None, "aa"), (91, "12 34!", None), (92, "", None)], "doc_id long, text string, lang string")
    trees = language_id.learn(docs)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predict(docs, trees).collect()}
    assert all(found[i][0] == ("aa", "bb")[i % 2] and 0.5 < found[i][1] <= 1 for i in range(60))
    assert {found[i] for i in (90, 91, 92)} == {("und", 0.0)}
    assert language_id.predict(docs, language_id.learn(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_a_context_spreads_no_more_than_all_probability():
    grams, lengths = language_id._grams([b"ab", b"abc", b"b"])
    trees = language_id.ContextTrees(["x"], np.zeros(len(grams), int), grams, np.ones(len(grams), np.int64))
    after = np.array([(int.from_bytes(b"\0\0 a") << 8) + s for s in range(256)])
    assert 0.5 < np.exp(trees._cost(after, language_id.ORDER)).sum() <= 1 + 1e-9


def test_lm_scores_beat_word_counts_on_held_out_texts(spark):
    texts = _texts(9, 300) + ODD
    docs = _docs(spark, texts).selectExpr("doc_id", "text", "if(doc_id % 2 = 0, 'x', null) lang", "doc_id % 10 <> 0 learn")
    rows = {r.doc_id: r for r in lm_scoring.score(docs).collect()}
    assert len(rows) == len(texts)
    assert all(r.score < 0 and r.n_known <= r.n_tokens for r in rows.values())
    assert rows[300].n_tokens == 1 and rows[306].n_tokens == 5001
    held = [rows[i] for i in range(0, 300, 10)]
    assert sum(r.score for r in held) > 1.02 * sum(r.base_score for r in held)


def test_nearest_vectors_are_found(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 20)) * rng.uniform(0.5, 2, (400, 1))
    x[50:90] = x[0]
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(x)]
    odd = [(1000, None), (1020, [0.0] * 20), (1040, [float("nan")] * 20), (1060, [None] * 20), (1080, []), (None, [1.0] * 20)]
    found = vector_search.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()
    hits = 0
    for q in range(0, 400, 20):
        scores = x @ x[q]
        best = [i for i in np.lexsort((np.arange(400), -np.round(scores, 9))) if i != q][:20]
        got = sorted((r["rank"], r.vec_id) for r in found if r.query_id == q)
        assert [n for n, _ in got] == list(range(1, 21)) and q not in {v for _, v in got}
        hits += len(set(best) & {v for _, v in got})
    assert {r.query_id for r in found} == set(range(0, 400, 20))
    assert hits >= 0.9 * 400


def _found(spark, x, k=20):
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(x)]
    found: dict = {}
    for r in vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), k=k).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = [len(found[q] & set([i for i in np.argsort(-(x @ x[q])) if i != q][:k])) for q in range(0, len(x), 20)]
    return found, sum(hits) / len(hits) / min(k, len(x) - 1)


def test_one_long_vector_hides_no_others(spark):
    x = np.random.default_rng(7).normal(size=(3000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    x[5] *= 1000
    found, recall = _found(spark, x)
    assert {len(v) for v in found.values()} == {20} and recall >= 0.9


def test_vectors_that_are_never_near_change_no_result(spark):
    rng = np.random.default_rng(10)
    x = rng.normal(size=(300, 64))
    tiny = rng.normal(size=(1500, 64)) * 1e-9
    near = [(i, v.tolist()) for i, v in enumerate(x)]
    far = [(1001 + i * 20, v.tolist()) for i, v in enumerate(tiny)]
    alone, among = (
        sorted((r.query_id, r["rank"], r.vec_id) for r in vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect())
        for rows in (near, near + far)
    )
    assert len(alone) == 300 and among == alone


def test_a_query_that_points_away_still_finds_all_it_can(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 16)  # several blocks of queries and of stored vectors
    x = np.random.default_rng(8).normal(size=(300, 64)) * 0.01 + np.eye(64)[0]
    x /= np.linalg.norm(x, axis=1)[:, None]
    x[0] *= -1
    found, recall = _found(spark, x)
    assert {len(v) for v in found.values()} == {20} and recall >= 0.9
    assert {len(v) for v in _found(spark, x[:21])[0].values()} == {20}


def test_tasks_compare_bounded_blocks(spark, monkeypatch):
    best = vector_search._best

    def checked(k):
        run = best(k)

        def bounded(queries, stored):
            assert max(len(queries), len(stored)) < 64
            return run(queries, stored)

        return bounded

    monkeypatch.setattr(vector_search, "BLOCK", 16)
    monkeypatch.setattr(vector_search, "_best", checked)
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(9).normal(size=(400, 8)))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert vector_search.nearest(vectors, every=1, k=3).count() == 1200
