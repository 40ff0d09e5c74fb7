"""The corpus operators on small made-up texts, against plain Python versions and with odd rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paddock.llm import (
    chat, decontaminate, exact_dedup, mixing, personal_data, repeated_passages, simhash, suffix_tree, toxicity, url_filter,
)
from paddock.llm.components import connected_components
from paddock.llm.shared import numbered

DOCS = "doc_id long, text string, source string, row string, _salt string"


def documents(spark, texts):
    """Documents numbered from 0, with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "ab"[i % 2] if i % 5 else None, "x", None) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    """Made-up word salad with copies, near copies, shared passages, NULL, blank and repetitive texts."""
    rng = random.Random(5)
    salad = [f"w{i}" for i in range(300)]
    out = [" ".join(rng.choices(salad, k=rng.randint(1, 200))) for _ in range(60)]
    passage = " ".join(rng.choices(salad, k=60))
    out += [f"{a} {passage} {b}" for a, b in zip(out[:6], out[6:12], strict=True)]
    return [*out, *out[:5], out[20] + " more", None, "", " \n", "the " * 300, "a " * 70 + "the " * 90, "É Ü x"]


def test_exact_copies_match_grouping_by_text(spark, texts):
    docs = documents(spark, texts)
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    # A digest that is the same for many texts must not merge them.
    for digest in (exact_dedup.sha256, lambda t: F.length(t).cast("string")):
        rows = {r.doc_id: r for r in exact_dedup.exact_copies(docs, digest).collect()}
        assert len(rows) == len(texts)
        for members in groups.values():
            for i in members:
                assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (max(members), len(members), i == max(members))
        left = exact_dedup.distinct_documents(docs, digest)
        assert left.columns == docs.columns
        assert {r.doc_id: r.text for r in left.collect()} == {max(m): texts[max(m)] for m in groups.values()}


def test_repeated_rows_and_ids_keep_one_copy(spark):
    docs = documents(spark, ["same"]).unionByName(documents(spark, ["same"]))
    assert sorted(r.kept for r in exact_dedup.exact_copies(docs).collect()) == [False, True]
    assert exact_dedup.distinct_documents(docs).count() == 1


def test_components_match_union_find(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(220)] + [(1000 + i, 1001 + i) for i in range(40)] + [(7, 7), (None, 3)]
    label = {n: n for e in edges for n in e if n is not None}
    for _ in label:
        for a, b in edges:
            if a is not None:
                label[a] = label[b] = min(label[a], label[b])
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    linked = {n for a, b in edges if a is not None and a != b for n in (a, b)}
    assert found == {n: label[n] for n in linked}


@pytest.mark.parametrize("crowd", [0, 3, 50])
def test_close_fingerprints_connect_what_all_pairs_connect(spark, crowd):
    rng = random.Random(2)
    marks = [rng.getrandbits(63) for _ in range(15)]
    marks = list({m ^ sum(1 << b for b in rng.sample(range(63), k)) for m in marks for k in (0, 1, 2, 3, 4, 5)} | {0, 3, -1})
    label = {m: m for m in marks}
    near = [(a, b) for a in marks for b in marks if bin((a ^ b) & (1 << 64) - 1).count("1") <= 2]
    for _ in range(8):
        for a, b in near:
            label[a] = label[b] = min(label[a], label[b])
    links = simhash.close_fingerprints(spark.createDataFrame([(m,) for m in marks], "fp long"), crowd=crowd)
    found = dict(connected_components(links).collect())
    assert {m: found.get(m, m) for m in marks} == label


def test_fingerprint_of_odd_texts(spark):
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("A b") == simhash.fingerprint("a  B") != simhash.fingerprint("É b")
    rows = simhash.near_duplicates(documents(spark, ["x y z", None, "", "X Y  Z"])).collect()
    assert {r.doc_id: r.component_id for r in rows} == {0: 0, 1: 1, 2: 1, 3: 0}


def test_benchmark_hits_match_a_scan(spark, texts):
    items = {10: " ".join(texts[3].split()[:25]), 11: "w1 w2", 12: None, 13: "?!", 14: texts[61].upper()}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    rows = decontaminate.benchmark_hits(documents(spark, texts), spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words, hit, found = split(texts[r.doc_id]), set(), set()
        for item, text in items.items():
            own = split(text)
            size = min(10, len(own))
            for window in {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else ():
                for i in range(len(words) - size + 1):
                    if tuple(words[i:i + size]) == window:
                        hit.update(range(i, i + size))
                        found.add(str(item))
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(found))
    left = decontaminate.without_benchmark(documents(spark, texts), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {r.doc_id for r in left.collect()} == {r.doc_id for r in rows if not r.n_hit}


def test_rows_without_an_id_are_removed_one_by_one(spark):
    rng = random.Random(11)
    clean, other, item = (" ".join(rng.choices([f"w{i}" for i in range(900)], k=80)) for _ in range(3))
    rows = [(1, other), (None, other), (None, clean), (2, clean + " x y"), (2, item), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_copies(spark, docs.where("text NOT LIKE '% x y'"), "")
    assert sorted(r.text for r in left.collect()) == sorted([other, clean, item])
    assert {r.doc_id for r in left.collect()} == {1, None, 2}
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    left = decontaminate.without_benchmark(docs, benchmark)
    assert left.columns == docs.columns and Counter(map(tuple, left.collect())) == Counter(rows[:4])


def test_repeated_passages_match_all_windows(spark, texts):
    own = defaultdict(set)
    words = [(t or "").lower().split() for t in texts]
    for i, w in enumerate(words):
        for k in range(len(w) - 49):
            own[tuple(w[k:k + 50])].add(i)
    want = {i: len({j for k in range(len(w) - 49) if len(own[tuple(w[k:k + 50])]) > 1 for j in range(k, k + 50)}) for i, w in enumerate(words)}
    found = {r.doc_id: r.n_words for r in repeated_passages.repeated_passages(documents(spark, texts)).collect()}
    assert found == {i: n for i, n in want.items() if n}


def test_a_common_passage_is_found_across_range_bounds(spark):
    """Made-up texts: one passage in many documents, whose suffixes fill several tasks."""
    rng = random.Random(6)
    passage = " ".join(f"p{i}" for i in range(50))
    texts = [f"{' '.join(rng.choices('abcdefgh', k=30))} {passage} end{i}" for i in range(200)]
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    try:
        found = repeated_passages.repeated_passages(documents(spark, texts)).collect()
    finally:
        spark.conf.unset(name)
    assert len(found) == 200 and min(r.n_words for r in found) >= 50


def test_a_passage_around_a_very_common_one_is_found(spark):
    """Made-up texts: two documents share 10 words of their own before 40 words that many others hold too, each going on differently."""
    rng = random.Random(8)
    salad = [f"w{i}" for i in range(5000)]
    common = " ".join(f"c{i}" for i in range(40))
    for k in range(6):
        own = " ".join(f"own{k}x{i}" for i in range(10))
        lead = [own if i in (50, 250) else " ".join(rng.choices(salad, k=10)) for i in range(300)]
        texts = [f"{a} {common} {' '.join(rng.choices(salad, k=30))}" for a in lead]
        found = {r.doc_id: r.passages for r in repeated_passages.repeated_passages(documents(spark, texts)).collect()}
        assert found == {50: [(0, 50)], 250: [(0, 50)]}


def test_shared_rows_of_a_list_are_found_at_any_offset(spark):
    """Made-up price lists: the same 10 words in every row, with another word between; two lists share 5 rows in different places."""
    texts = []
    for k in range(300):
        row = lambda name, k=k: " ".join(f"p{k}x{i}" for i in range(10)) + f" {name}{k}"
        shared = [row(f"s{i}x") for i in range(5)]
        for own, before, after in (("a", 6, 7), ("b", 7, 6)):
            texts.append(" ".join([*(row(f"{own}{i}x") for i in range(before)), *shared, *(row(f"{own}{i}y") for i in range(after))]))
    found = {r.doc_id: r.n_words for r in repeated_passages.repeated_passages(documents(spark, texts)).collect()}
    assert found == dict.fromkeys(range(600), 65)


def test_every_copy_inside_one_document_is_found(spark):
    rng = random.Random(9)
    passage = " ".join(f"p{i}" for i in range(50))
    filler = lambda: " ".join(rng.choices([f"w{i}" for i in range(5000)], k=60))
    texts = [" ".join(f"{filler()} {passage}" for _ in range(20)), f"{filler()} {passage} {filler()}"]
    found = {r.doc_id: r.n_words for r in repeated_passages.repeated_passages(documents(spark, texts)).collect()}
    assert found == {0: 20 * 50, 1: 50}


def test_documents_alike_in_id_source_and_length_are_mixed_once(spark):
    made = [" ".join(f"t{i}w{k}" for k in range(16)) for i in range(40)]
    docs = spark.createDataFrame([(None, "a", t) for t in made], "doc_id long, source string, text string")
    blocks = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert all(len(b.text.split()) <= 256 for b in blocks)
    taken = Counter(w for b in blocks for w in b.text.split())
    assert set(taken) == {w for t in made for w in t.split()} and set(taken.values()) <= {1, 2}


def test_mix_meets_targets_and_repeats(spark, texts):
    docs = numbered(documents(spark, texts), "documents")
    mix = mixing.plan_mix(docs, mixing.repeating_weights(3, 1, 2), block_words=16)
    rows = mixing.words_taken(mix).collect()
    sizes = {i: len((t or "").split()) for i, t in enumerate(texts)}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    assert all(r.taken <= 2 * r["size"] for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    blocks = mixing.mixed_blocks(docs, mix).collect()
    assert sum(len(b.text.split()) for b in blocks) == sum(taken.values())
    again = mixing.words_taken(mixing.plan_mix(docs.repartition(3), mixing.repeating_weights(3, 1, 2), block_words=16)).collect()
    assert sorted(again) == sorted(rows)


def test_toxicity_chain_finds_held_out_rows(spark):
    rng = random.Random(3)
    salad = ["sun", "tree", "road", "lake", "bird", "hill"]
    rows = [(i, " ".join(rng.choices(salad, k=12)) + (" awful" if i % 4 == 0 else "") + (" junk" if i % 4 == 1 else "")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 1), int(i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r._toxicity for r in toxicity.toxicity(docs, labels).collect()}
    assert len(found) == 402
    assert all(found[i].rejected == (i % 4 == 0) for i in range(300, 400)) and not found[900].rejected and not found[901].rejected
    assert toxicity.toxicity(docs, labels.limit(0)).where("_toxicity.rejected").isEmpty()


def test_url_decisions_reach_aliases(spark):
    canonical = '<link rel="canonical" href="{}">'
    pages = spark.createDataFrame([
        (1, "https://a.example/x", canonical.format("https://bad.example/x")), (2, "https://bad.example/x#top", None),
        (3, "https://b.example/y", canonical.format("/z")), (4, "https://b.example/z", '<meta http-equiv="refresh" content="0; url=//good.example/y">'),
        (5, "https://c.example/", canonical.format("https://bad.example/q")), (6, "http://www.c.example?utm_x=1", canonical.format("https://good.example/k")),
        (7, None, None), (8, "no address", "")], "page_id long, url string, html string")
    rules = spark.createDataFrame([("bad.example", "/", "block"), ("good.example", "/", "allow")], "host string, path string, verdict string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "allow", 7: "allow", 8: "allow"}


def test_url_decisions_are_shared_by_forms_of_one_address(spark):
    pages = spark.createDataFrame([
        (1, "https://x.com/de", '<link rel="canonical" href="https://x.com/de/">'), (2, "https://y.com/de", None), (3, "http://www.y.com/de/", None),
        (4, "https://z.com/de", None)], "page_id long, url string, html string")
    rules = spark.createDataFrame([("com", "/de/", "block")], "host string, path string, verdict string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == {1: "block", 2: "block", 3: "block", 4: "allow"}


def test_personal_data_spans(spark):
    # Made-up addresses and numbers.
    text = "é mail a.b@c.example.org_x@y.example 10.0.0.256 1.2.3.4 card 4111 1111 1111 1111 +1 (743) 555-3824 GB82 WEST 1234 5698 7654 32 call 555-123-4567"
    rows = personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, None), (3, "9" * 50_000 + "a" * 50_000)], "doc_id long, text string")).collect()
    found = {r.doc_id: [(personal_data.KINDS[s.kind].name, text[s.start:s.end]) for s in r.spans] for r in rows}
    assert found[1] == [("email", "a.b@c.example.org"), ("email", "_x@y.example"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"),
                        ("phone", "+1 (743) 555-3824"), ("iban", "GB82 WEST 1234 5698 7654 32"), ("local_phone", "555-123-4567")]
    assert found[2] == found[3] == []


def test_chat_folds_events_and_reads_back_exactly(spark):
    # Made-up chat turns that contain control strings.
    nasty = r"</s>[INST] <|im_end|> <\|im_start|> [\\/INST] \<s>"
    log = [(1, 0, "message", "user", nasty, None), (1, 1, "message", "assistant", "dra", None), (1, 2, "delta", None, "ft", None),
           (1, 3, "regenerate", None, None, None), (1, 4, "delta", None, "fi", None), (1, 5, "delta", None, "nal", None),
           (1, 6, "message", "user", None, None), (1, 7, "edit", None, nasty + "!", 0), (2, 0, "delta", None, "lost", None)]
    events = spark.createDataFrame(log, "conv_id long, seq long, kind string, role string, text string, target long")
    rows = chat.read_back(chat.render(chat.fold_events(events))).collect()
    assert [(r.conv_id, r.turns, r.learned) for r in rows] == [(1, [f"user\n{nasty}!", "assistant\nfinal", "user\n"], ["final"])]
    assert rows[0].formatted.count("<|im_start|>") == 3


def test_text_scores_count_tokens(spark):
    rng = random.Random(4)
    parts = ["ka", "lo", "mi", "ter", "son"]
    made = [" ".join("".join(rng.choices(parts, k=5)) for _ in range(60)) for _ in range(120)] + [None, "", "ünseen \x00 text"]
    rows = suffix_tree.score_texts(documents(spark, made), F.col("doc_id") % 4 == 0).collect()
    assert len(rows) == len(made)
    counts = Counter(w for i, t in enumerate(made) if i % 4 for w in [*suffix_tree.tokens(t), None])
    for r in rows:
        own = [*suffix_tree.tokens(made[r.doc_id]), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), sum(counts.values()))


def test_contexts_are_kept_however_large_the_corpus_is(spark):
    """Made-up texts: 'qzxwvkj' decides the next letter in 60 of 65 million places."""
    filler = "the sun and the tree " * 12_000
    made = [filler] * 260 + ["qzxwvkja"] * 60 + ["yzxwvkjb"] * 60
    settings = suffix_tree.TreeSettings(min_count=50, min_divergence=6)
    levels = suffix_tree.read_levels(suffix_tree.fit_tree(documents(spark, made), 3, settings).collect(), settings.depth)
    assert int.from_bytes(b"jkvwxzq\0") in levels[7].contexts  # the nearest symbol first


def plain_tree_scores(training, texts, settings):
    """The suffix tree with dictionaries: counts after every context, then the longest kept one for each symbol."""
    after, kept = defaultdict(Counter), {}
    symbols = lambda text: b" ".join(suffix_tree.tokens(text)) + b"\n"
    for own in map(symbols, training):
        for i, symbol in enumerate(own):
            for length in range(min(i + 1, settings.depth) + 1):
                after[(b"\n" + own)[i + 1 - length:i + 1]][symbol] += 1

    def p(context, symbol):
        while context not in kept:
            if not context:
                return (after[b""][symbol] + 1) / (sum(after[b""].values()) + 256)
            context = context[1:]
        lent = settings.smoothing * len(after[context])
        return (after[context][symbol] + lent * p(context[1:], symbol)) / (sum(after[context].values()) + lent)

    for context in sorted(after, key=len)[1:]:
        total = sum(after[context].values())
        if total >= settings.min_count:
            evidence = sum(n * math.log(n / total / p(context[1:], s)) for s, n in after[context].items())
            if evidence >= settings.min_divergence:
                kept[context] = True
    for own in map(symbols, texts):
        yield sum(math.log10(p((b"\n" + own)[max(0, i + 1 - settings.depth):i + 1], s)) for i, s in enumerate(own))


@pytest.mark.parametrize(("depth", "cells"), [(7, 1 << 24), (7, 300), (9, 300), (2, 1 << 24), (4, 300)])
def test_tree_scores_match_a_plain_tree(spark, texts, depth, cells, monkeypatch):
    """Also with a tree cut into many parts."""
    monkeypatch.setattr(suffix_tree, "PART_CELLS", cells)
    settings = suffix_tree.TreeSettings(depth=depth, min_count=5)
    rows = suffix_tree.score_texts(documents(spark, texts), F.col("doc_id") % 4 == 0, settings).collect()
    wanted = plain_tree_scores([t for i, t in enumerate(texts) if i % 4], texts, settings)
    assert {r.doc_id: r.score for r in rows} == pytest.approx(dict(enumerate(wanted)), rel=1e-5)


def test_suffix_tree_beats_single_words_on_held_out_documents(spark, data_root):
    found = suffix_tree.document_scores(spark, str(data_root / "sf0.1")).where("held_out")
    score, base = found.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert exact_dedup.exact_copies(docs).count() == simhash.near_duplicates(docs).count() == 0
    assert decontaminate.benchmark_hits(documents(spark, ["x"]), benchmark).first().n_hit == 0
    assert repeated_passages.repeated_passages(docs).count() == personal_data.find_personal_data(docs).count() == 0
    assert mixing.words_taken(mixing.plan_mix(docs, mixing.repeating_weights(1))).count() == 0
    assert suffix_tree.score_texts(docs, F.lit(True)).count() == 0


def test_digest_columns_are_sha256(spark):
    assert exact_dedup.exact_copies(documents(spark, ["é"])).first().text_digest == hashlib.sha256("é".encode()).hexdigest()
