"""Corpus preparation on small made-up tables with odd rows, against brute force."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from itertools import accumulate, permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from wryspark.llm import decontaminate, filter_audit, jaccard_join, language_id, minhash_tables, mixing, quality, quotes, repeats, sharding, token_alignment, toxicity, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, row string, score double"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed=3):
    """Invented texts: near and exact copies, repeated passages, odd characters, empty, null and long ones."""
    rng = np.random.default_rng(seed)
    vocabulary = ["".join(rng.choice(list("abcdeéß"), rng.integers(2, 8))) for _ in range(400)]
    texts = [" ".join(rng.choice(vocabulary, rng.integers(20, 90))) for _ in range(40)]
    passage = " ".join(rng.choice(vocabulary, 60))
    for i in range(12):
        words = texts[i].split()
        words[len(words) // 2] = "Changed"
        texts.append(" ".join(words))
    texts += [texts[0], texts[0].upper(), texts[1] + "\n" + passage, passage + " end", "x" * 700, "ab " * 300]
    texts += ["", None, None, "   \n\t", "one", "two words", "two words", "\x00 odd \U0001f600", " ".join(rng.choice(vocabulary, 30_000))]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts()
    rows = [(i, t, "en" if i % 3 else None, None if i % 7 == 0 else f"s{i % 3}", "clash", 0.5) for i, t in enumerate(texts)]
    rows += [rows[2], rows[2], (None, "no id here at all", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, width=3):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if len(words) >= width else {tuple(words)} - {()}


def test_similar_groups_equal_all_pairs(docs, empty):
    rows = docs.collect()
    sets = [shingles(r["text"]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 90 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((rows[i]["doc_id"] for i, h in enumerate(group) if h == g and rows[i]["doc_id"] is not None), default=None) for g in set(group)}
    expected = Counter((r["doc_id"], len(s), least[g]) for r, s, g in zip(rows, sets, group, strict=True))
    found = jaccard_join.similar_groups(docs, carry=["doc_id"], order_by="doc_id").collect()
    assert Counter((r["row"]["doc_id"], r["size"], r["first"]) for r in found) == expected
    # Blocks so small that every cluster is cut.
    cut = jaccard_join.similar_groups(docs, carry=["doc_id"], order_by="doc_id", block_shingles=60).collect()
    assert Counter((r["row"]["doc_id"], r["size"], r["first"]) for r in cut) == expected
    assert jaccard_join.similar_groups(empty, carry=["doc_id"], order_by="doc_id").count() == 0


def test_one_of_each_group_stays(docs):
    kept = jaccard_join.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    texts = Counter(r["text"] for r in kept.collect())
    assert texts["two words"] == 1 and texts[None] == 2 and texts[""] == 1


def test_repeated_bytes_equal_brute_force(docs, empty):
    rows = docs.collect()
    raw = [(r["text"] or "").encode() for r in rows]
    seen = Counter(t[i : i + 200] for t in raw if len(t) < 50_000 for i in range(len(t) - 199))
    expected = Counter()
    for row, t in zip(rows, raw, strict=True):
        gone = bytearray(len(t))
        for i in range(len(t) - 199) if len(t) < 50_000 else ():
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        spans = len(re.findall(b"\1+", bytes(gone)))
        expected[row["doc_id"], len(t), sum(gone), spans, bytes(c for c, g in zip(t, gone, strict=True) if not g)] += 1
    found = repeats.remove_repeats(docs, carry=["doc_id"]).collect()
    assert Counter((r["row"]["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found) == expected
    # Groups so small that most ranges are dealt to several tasks.
    dealt = repeats.remove_repeats(docs, carry=["doc_id"], group_bytes=2000).collect()
    assert Counter((r["row"]["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in dealt) == expected
    assert repeats.remove_repeats(empty, carry=["doc_id"]).count() == 0


def test_benchmark_windows_equal_brute_force(spark, docs, empty):
    texts = [r["text"] for r in docs.collect() if r["text"]]
    items = [(1, " ".join(texts[3].split()[2:16])), (2, "TWO words"), (2, "TWO words"), (3, None), (4, ""), (None, "one"), (5, "never seen words of this kind")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = Counter()
    for row in docs.collect():
        words, hit, found = split(row["text"]), set(), set()
        for item, text in items:
            own = split(text)
            n = min(10, len(own))
            windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
            for i in range(len(words) - n + 1) if n else ():
                if tuple(words[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.update({str(item)} if item is not None else ())
        expected[row["doc_id"], len(words), len(hit), tuple(sorted(found))] += 1
    for block in (200_000, 3):
        found = decontaminate.find_passages(docs, benchmark, carry=["doc_id"], block_windows=block).collect()
        assert Counter((r["row"]["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in found) == expected
    assert decontaminate.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert decontaminate.find_passages(empty, benchmark, carry=["doc_id"]).count() == 0


def test_classifier_learns_from_toxic_and_unlabelled_texts(spark, docs):
    # Invented words stand for insults.
    rng = np.random.default_rng(0)
    plain = [" ".join(rng.choice(["tree", "river", "stone", "cloud", "bread", "lamp"], 30)) for _ in range(600)]
    toxic = [f"{t} {rng.choice(['grumblewort', 'snarlfax'])}" for t in plain[:200]]
    table = [(i, t, int(i < 150)) for i, t in enumerate([*toxic[:150], *plain[200:], *toxic[150:190]])]
    known = spark.createDataFrame(table, "doc_id long, text string, toxic int")
    model = toxicity.train(known.drop("toxic"), known.where("doc_id < 150 or doc_id % 2 = 0").drop("text"), max_features=100)
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*toxic[190:], *plain[:10], "", None])], "doc_id long, text string")
    scores = {r["row"]["doc_id"]: r["score"] for r in toxicity.score_texts(rows, model, carry=["doc_id"]).collect()}
    assert all((scores[i] >= 0.5) == (i < 10) for i in range(22))
    assert toxicity.score_texts(rows.limit(0), model, carry=["doc_id"]).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(docs, labels).count() == docs.count()


def test_mixture_follows_weights_and_repeats(spark, docs, empty):
    many = spark.range(6000).selectExpr("id doc_id", "concat('text number ', id) text", "if(id % 3 = 0, 'a', 'b') source")
    mixed = mixing.mix_sources(many, {"a": 1.0, "b": 1.0})
    counts = {r["source"]: r["count"] for r in mixed.groupBy("doc.source").count().collect()}
    assert abs(counts["a"] - 3000) < 250 and abs(counts["b"] - 3000) < 250
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(many.repartition(5), {"a": 1.0, "b": 1.0}).collect())
    assert {r[0] for r in mixing.mix_sources(many, {"a": 1.0}).select("doc.source").distinct().collect()} == {"a"}
    assert mixing.mix_sources(docs).select("doc.*").columns == docs.columns
    assert mixing.mix_sources(empty).count() == 0


def test_new_columns_replace_those_of_the_same_name(spark, docs, tmp_path):
    docs.withColumnsRenamed({docs.columns[-1]: "Copy"}).write.parquet(f"{tmp_path}/documents.parquet")
    mixed = mixing.mixed_documents(spark, str(tmp_path))
    assert [c.lower() for c in mixed.columns].count("copy") == 1 and mixed.agg({"copy": "min"}).first()[0] == 1
    sharded = sharding.shard_documents(docs.withColumnsRenamed({docs.columns[-1]: "Shard"}), shards=3)
    assert [c.lower() for c in sharded.columns].count("shard") == 1
    assert {r["shard"] for r in sharded.select("shard").collect()} <= {0, 1, 2} and sharded.count() == docs.count()


def test_shards_are_balanced_and_edited_slot_by_slot(docs, empty):
    rows = sharding.assign_shards(docs, carry=["doc_id", "text"], shards=4).collect()
    assert len(rows) == docs.count()
    for shard in range(4):
        own = sorted(r["place"] for r in rows if r["shard"] == shard)
        assert own == list(range(len(own)))
    assert all(r["text_crc32"] == zlib.crc32((r["doc"]["text"] or "").encode()) for r in rows)
    sizes = np.random.default_rng(1).integers(1, 1000, sharding.SLOTS).tolist()
    first = sharding.rebalance(sharding.SlotMap(), sizes, 24)
    grown = sharding.rebalance(first, sizes, 25, tolerance=0.01)
    load = np.bincount(grown.shards, sizes)
    assert grown.version == 2 and load.max() - load.min() <= 0.01 * load.mean()
    assert all(a == b or b == 24 for a, b in zip(first.shards, grown.shards, strict=True))
    assert sharding.assign_shards(empty, carry=["doc_id"]).count() == 0


def test_quality_counts_equal_brute_force(docs, empty):
    found = quality.judge(docs, carry=["doc_id", "text"]).collect()
    assert len(found) == docs.count()
    for r in found:
        text = r["doc"]["text"] or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {k for i, w in enumerate(zip(words, words[1:], words[2:], strict=False)) if windows[w] > 1 for k in (i, i + 1, i + 2)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
    assert quality.judge(empty, carry=["doc_id"]).count() == 0


def test_languages_are_told_apart(spark, empty):
    # Invented languages with syllables of their own.
    rng = np.random.default_rng(5)
    say = lambda syllables: " ".join("".join(rng.choice(syllables, 3)) for _ in range(40))
    texts = {"aa": [say(["ka", "to", "mi"]) for _ in range(30)], "bb": [say(["sch", "ön", "wei"]) for _ in range(30)]}
    rows = [(lang, t) for lang, own in texts.items() for t in own]
    table = spark.createDataFrame([(i, lang, t) for i, (lang, t) in enumerate(rows)], "doc_id long, lang string, text string")
    language_id.checkpoint_root(spark)
    known = language_id.build_filter(language_id.count_ngrams(table.where("doc_id % 2 = 0")))
    odd = spark.createDataFrame([(100, None, None), (101, None, "12 !?"), (102, None, "")], table.schema)
    found = {r["row"]["doc_id"]: r["lang_pred"] for r in language_id.predict(table.unionAll(odd), known, carry=["doc_id"]).collect()}
    assert all(found[i] == lang for i, (lang, _) in enumerate(rows))
    assert {found[i] for i in (100, 101, 102)} == {"und"}
    assert language_id.build_filter(language_id.count_ngrams(empty)) is None


def test_url_rules_and_models(spark):
    urls = [f"https://good{i}.shop.com/item/{i}" for i in range(60)] + [f"http://bad{i}.casino.net/fr/{i}" for i in range(60)]
    urls += ["http://x.casino.org/fr/3", "HTTPS://A.Example.COM/en/x?q#f", "http://www.example.com/en/", None, "", "no scheme", "http://net/es/", "http://net/es/"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r["page"]["url"]: r for r in url_filter.judge_urls(pages).collect()}
    assert (found["HTTPS://A.Example.COM/en/x?q#f"]["host"], found["HTTPS://A.Example.COM/en/x?q#f"]["path"]) == ("a.example.com", "/en/x")
    assert found["HTTPS://A.Example.COM/en/x?q#f"]["rule"] == "example.com/en/"
    assert found["http://www.example.com/en/"]["verdict"] == "allow" and found["http://net/es/"]["verdict"] == "block"
    assert found["http://x.casino.org/fr/3"]["rule"] is None and found["http://x.casino.org/fr/3"]["verdict"] == "block"
    assert found[None]["host"] == found["no scheme"]["path"] == ""
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_quotations_become_links(spark):
    # A made-up exchange of messages.
    rows = [
        (1, 0, "a", "Shall we meet?\nAt noon."), (1, 1, "b", "Yes.\n> Shall we meet?"), (1, 2, "a", "Good!\n> Yes.\n> > shall we MEET"),
        (1, 3, "c", "> never written\nHello"), (2, 0, "a", None), (None, 0, "a", "Yes."), (2, 1, "b", ""),
    ]
    found = {(r["conv_id"], r["turn"]): r for r in quotes.link_quotes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert len(found) == len(rows)
    assert found[1, 1]["reply_to"] == 0 and found[1, 1]["text"] == "Yes."
    assert found[1, 2]["depth"] == 2 and found[1, 2]["reply_to"] == 1
    assert found[1, 3]["reply_to"] is None and found[2, 0]["text"] == ""
    assert [found[1, t]["place"] for t in range(4)] == [1, 2, 3, 4] and found[None, 0]["place"] is None
    assert quotes.link_quotes(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()



def linked(spark, rows):
    found = quotes.link_quotes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert len(found) == len(rows)
    return found


def test_threads_reach_the_start_and_keep_branches_apart(spark):
    # A made-up exchange: each message quotes only the one it answers.
    answers = {1: 0, 2: 0, 3: 1, 4: 2, 5: 3, 6: 4, 7: 5}
    rows = [(1, t, "a", f"Made-up text {t}." + (f"\n> Made-up text {answers[t]}." if t else "")) for t in range(8)]
    found = linked(spark, rows)
    assert [r["turn"] for r in found] == [0, 1, 3, 5, 7, 2, 4, 6]
    up = {r["turn"]: r["reply_to"] for r in found}
    threads = {t: thread_to(t, up) for t in up}
    assert threads[7] == [0, 1, 3, 5, 7] and threads[6] == [0, 2, 4, 6]
    assert all(r["depth"] == len(threads[r["turn"]]) - 1 for r in found)
    assert [r["place"] for r in found] == list(range(1, 9))


def thread_to(turn, up):
    thread = []
    while turn is not None:
        thread, turn = [turn, *thread], up[turn]
    return thread


def test_reply_order_of_random_and_long_conversations(spark):
    """Places and depths equal those of sorting the messages by their whole threads."""
    rng = random.Random(3)
    trees = {c: {t: rng.choice([None, *range(t)]) if t else None for t in range(c * 5)} for c in range(1, 9)}
    trees[9] = {t: t - 1 if t else None for t in range(10_000)}  # each answers the one before
    trees[10] = {t: 0 if t else None for t in range(2_000)}  # all answer the first
    rows = [(c, t, up) for c, tree in trees.items() for t, up in tree.items()]
    found = quotes._reply_order(spark.createDataFrame(rows, "conv_id long, turn long, reply_to long")).collect()
    assert len(found) == len(rows)
    got = {(r["conv_id"], r["turn"]): (r["place"], r["depth"], r["reply_to"]) for r in found}
    assert all(got[9, t][:2] == (t + 1, t) for t in range(10_000))
    del trees[9]
    for c, tree in trees.items():
        threads = sorted(thread_to(t, tree) for t in tree)
        assert [got[c, thread[-1]] for thread in threads] == [(i, len(thread) - 1, tree[thread[-1]]) for i, thread in enumerate(threads, 1)]


def test_quotations_find_the_message_they_come_from(spark):
    # Made-up mails; Bob signs each of them.
    sign = "\n\nBob Sample\nSample Works"
    mark = lambda text: "\n".join(f"> {line}" for line in text.split("\n"))
    rows = [
        (1, 0, "b", "Shall we meet at noon?" + sign), (1, 1, "a", "Is the hall free, or do we need another place for all of us?"),
        (1, 2, "b", "Yes." + sign), (1, 3, "b", "Bring bread." + sign), (1, 4, "a", "Good.\n" + mark("Yes." + sign)),
        (1, 5, "c", "> Shall we meet at noon?\nI can.\n> Bring bread.\nI will."),
        (1, 6, "c", "It is.\n> Is the hall free, or do we\n> need another place for\n> all of us?"), (1, 7, "a", "Who?\n> Bob Sample"),
    ]
    found = {r["turn"]: r for r in linked(spark, rows)}
    assert found[4]["reply_to"] == 2 and found[4]["quoted"] == [(1, 2)]
    assert found[5]["quoted"] == [(1, 0), (1, 3)]
    assert found[6]["reply_to"] == 1 and found[7]["reply_to"] == 3


def test_one_row_sends_the_set_of_all_copies(spark):
    # Made-up texts, each in 40 rows that lie in different tasks.
    rows = spark.range(2000).selectExpr("id doc_id", "concat('these are the made up words of text ', id % 50) text", "xxhash64(id) sender").repartition(8)
    nodes = jaccard_join._nodes(rows, "text", ["sender"], 3).selectExpr("node", "row.sender")
    clusters = nodes.groupBy("node").agg({"sender": "min"}).toDF("node", "sender").cache()
    assert clusters.count() == 50
    sent = jaccard_join._clustered_sets(rows, clusters, 3)
    assert sent.select("node").distinct().count() == 50 and sent.count() < 250


def test_index_lists_link_every_pair_that_positions_allow():
    rng = np.random.default_rng(4)
    entries = np.array(sorted((int(k), int(s), int(rng.integers(s // 2, s * 5 // 4))) for k, s in zip(rng.integers(0, 6, 400), rng.integers(1, 60, 400), strict=True)))
    key, size, far = entries.T
    node = np.arange(len(key))
    group = node.copy()

    def join(a, b, group):
        group[group == group[a]] = group[b]

    for i in node:
        for j in node[:i][key[:i] == key[i]]:
            if size[j] <= far[i] and size[i] <= far[j]:
                join(i, j, group)
    for step in (7, 1000):
        walk, found = jaccard_join.ListWalk(), node.copy()
        for at in range(0, len(key), step):
            part = slice(at, at + step)
            for a, b in zip(*walk.links(key[part], size[part], far[part], node[part]), strict=True):
                join(a, b, found)
        assert len(set(zip(group.tolist(), found.tolist(), strict=True))) == len(set(group.tolist())) == len(set(found.tolist()))


def test_texts_without_the_words_of_a_language_are_not_kept(spark):
    # Made-up texts: a third common words, the others random letters; then nothing but random letters and one "the".
    rng = np.random.default_rng(2)
    letters = lambda n: ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 8)) for _ in range(n)]
    common = ["the", "of", "and", "to", "in", "is", "that", "it", "was", "for"]
    good = [" ".join(rng.permutation([*letters(140), *rng.choice(common, 60)])) for _ in range(40)]
    rows = [(i, t, "en") for i, t in enumerate(good)] + [(40, " ".join([*letters(199), "the"]), None)]
    found = {r["doc"]["doc_id"]: r["kept"] for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"), carry=["doc_id"]).collect()}
    assert found == {i: i < 40 for i in range(41)}


def test_quality_without_languages_is_the_base_rule(docs):
    found = quality.judge(docs.withColumn("lang", lit(None).cast("string")), carry=["doc_id"]).collect()
    assert all(r["kept"] != r["base_failed"] for r in found) and any(r["kept"] for r in found)


def test_urls_keep_their_marks(spark):
    urls = spark.createDataFrame([("a-b_c.org/x?y=1&z#%+:9\\]^é",)], "url string")
    grams = url_filter._characters(urls).collect()
    assert "".join(r["gram"][-1] for r in grams) == "a-b_c.org/x?y=0&z#%+:0****"


def test_places_far_into_a_text_are_told_apart(monkeypatch):
    data = np.random.default_rng(8).integers(97, 123, 6000).astype(np.uint8)
    offsets = np.array([0, 6000])
    whole = repeats.named_suffixes(data, offsets, 200)
    monkeypatch.setattr(repeats, "_PLACE", np.uint64((1 << 10) - 1))
    assert all(np.array_equal(a, b) for a, b in zip(whole, repeats.named_suffixes(data, offsets, 200), strict=True))


def test_minhash_tables_equal_all_pairs(docs, empty):
    rows = docs.collect()
    sets = [shingles(r["text"], 5) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((rows[i]["doc_id"] for i, h in enumerate(group) if h == g and rows[i]["doc_id"] is not None), default=None) for g in set(group)}
    expected = Counter((r["doc_id"], len(s), least[g]) for r, s, g in zip(rows, sets, group, strict=True))
    found = minhash_tables.near_duplicates(docs, carry=["doc_id"], order_by="doc_id").collect()
    assert Counter((r["row"]["doc_id"], r["size"], r["first"]) for r in found) == expected
    assert minhash_tables.near_duplicates(empty, carry=["doc_id"], order_by="doc_id").count() == 0


def test_table_keys_meet_as_often_as_stated():
    rng = np.random.default_rng(6)
    met = 0
    for _ in range(300):
        every = rng.integers(0, 1 << 63, 215, dtype=np.uint64) * np.uint64(2)
        # 185 of 215 shingles are common to both sets: a similarity of 0.86.
        a, b = every[:200], every[15:]
        keys = minhash_tables.table_keys(np.concatenate([a, b]), np.array([0, 200]), 9, 3)
        assert keys.shape == (2, 81)
        met += bool(np.any(keys[0] == keys[1]))
    assert met >= 298


def test_filters_in_every_order_equal_brute_force(spark, docs, empty, tmp_path):
    rows = docs.collect()
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 50, 2)] + [(0, 0, 0), (None, 1, 1), (3, None, None)]
    known = {i: (any(q == 1 for j, q, _ in labels if j == i), any(t == 1 for j, _, t in labels if j == i)) for i, _, _ in labels if i is not None}
    expected = Counter()
    for r in rows:
        text = r["text"] or ""
        words = WORD.findall(text)
        copy = r["doc_id"] is not None and any((o["text"] or "") == text and o["doc_id"] is not None and o["doc_id"] < r["doc_id"] for o in rows)
        fails = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), bool(re.search("[#$%&*|]", text)), copy]
        good, toxic = known.get(r["doc_id"], (False, False))
        for order in permutations(range(5)):
            gone = False
            for step, i in enumerate(order, 1):
                taken, late = fails[i] and not gone, fails[i] and gone
                gone |= fails[i]
                cell = (r["lang"] or "", "".join("ABCDE"[k] for k in order), step)
                values = {"rows": 1, "kept": not gone, "removed": taken, "redundant": late, "unique_fails": fails[i] and sum(fails) == 1, "good_lost": taken and good, "toxic_lost": taken and toxic}
                expected.update({(*cell, name): int(value) for name, value in values.items()})
                expected[cell[0], "ABCDE"[i], "shapley"] += taken
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = filter_audit.filter_interactions(spark, str(tmp_path)).collect()
    assert len(found) == 120 * 5 * len({r["lang"] for r in rows})
    for r in found:
        assert all(r[m] == expected[r["part"], r["filter_order"], r["step"], m] for m in filter_audit.MEASURES)
        assert r["shapley"] == expected[r["part"], r["filter_order"][r["step"] - 1], "shapley"]
    assert filter_audit.mask_cells(empty, spark.read.parquet(f"{tmp_path}/labels.parquet")).count() == 0


def test_tokens_of_two_vocabularies_line_up(spark, docs, tmp_path):
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    folder = Path(os.environ["TOKENIZER_DIR"])
    bytes_model = tokenizers.Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
    bytes_model.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=str(folder / "piece_bpe_32k.model"))
    letters, names = token_alignment._byte_letters(), {i: t for t, i in bytes_model.get_vocab().items()}
    # Made-up texts with special tokens' names, odd spaces and a character that stands for a space.
    odd = ["<|endoftext|> <s> </s>", " a  b\u00a0 c\u3000 d\r\n\t e ", "a\u2581b c", "don't  1234 ...", " ", "\u0627\u0644 \u4e2d\u6587 \U0001f600 x"]
    table = docs.select("doc_id", "text").unionAll(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")).cache()
    aligned, linked = [], Counter()
    for row in table.collect():
        text, ends, groups, links = row["text"], [], [], []
        a = bytes_model.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        for ids, spell in ((a, lambda i: bytes(letters[c] for c in names[i])), (b, lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("\u2581", " ").encode())):
            joined = list(accumulate(map(spell, ids)))
            ends.append({len(part): k for k, part in enumerate(joined, 1)})
            if text and joined[-1] != f" {text}".encode():
                a, b = [], []
        if a:
            i = j = 0
            for end in sorted(ends[0].keys() & ends[1].keys()):
                groups.append("|".join(",".join(map(str, ids)) for ids in (a[i : ends[0][end]], b[j : ends[1][end]])))
                i, j = ends[0][end], ends[1][end]
                links.append((a[i - 1], b[j - 1]))
        linked.update(links)
        aligned.append((row["doc_id"], len(a), len(b), groups, links))
    best = {b: max(n for (_, other), n in linked.items() if other == b) for b in {b for _, b in linked}}
    expected = Counter(
        (i, n_a, n_b, len(g), len(g), sum(linked[x] == best[x[1]] for x in links), sum(linked[x] for x in links), hashlib.sha256(";".join(g).encode()).hexdigest() if g else "")
        for i, n_a, n_b, g, links in aligned
    )
    table.write.parquet(f"{tmp_path}/documents.parquet")
    assert Counter(map(tuple, token_alignment.document_alignment(spark, str(tmp_path)).collect())) == expected
    models = (folder / "byte_bpe_50k.json").read_bytes(), (folder / "piece_bpe_32k.model").read_bytes()
    whole = token_alignment.align_tokens(table.where("doc_id < 3"), *models, carry=["doc_id"]).collect()
    assert all(sum(r["a_sizes"]) == len(r["a"]) and sum(r["b_sizes"]) == len(r["b"]) for r in whole)
    assert token_alignment.align_tokens(table.limit(0), *models, carry=[]).count() == 0


def test_quality_shuffles_texts_not_words(spark):
    # Invented texts in two languages; one is there twice, others are null, empty or share no word with any language.
    rng = np.random.default_rng(12)
    own = {"aa": ["ka", "to", "mi", "The", "so", "lu"], "bb": ["sch", "wei", "so", "den", "ur"]}
    rows = [(i, " ".join(rng.choice(own[lang], 60)), lang) for i, lang in enumerate(["aa", "bb"] * 8)]
    rows += [rows[0], (20, rows[1][1], None), (21, None, "aa"), (22, "", None), (23, "unlike anything", None), (24, "so unlike anything", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = quality.judge(docs, carry=["doc_id", "text"])

    counts = {"aa": Counter(), "bb": Counter()}
    for _, text, lang in rows:
        counts.get(lang, Counter()).update((text or "").lower().split())
    usual = {lang: {w: n / sum(c.values()) for w, n in c.items()} for lang, c in counts.items()}
    part = lambda x, y: x * np.log2(2 * x / (x + y)) / 2 if x > 0 else 0.0
    found = judged.collect()
    assert len(found) == len(rows)
    for r in found:
        words = Counter((r["doc"]["text"] or "").lower().split())
        nearest = (1.0, 0.0)
        for q in usual.values():
            p = {w: n / sum(words.values()) for w, n in words.items() if w in q}
            pairs = [(p.get(w, 0.0), q[w]) for w in q] + [(max(0.0, 1 - sum(p.values())), max(0.0, 1 - sum(q.values())))]
            if p:
                nearest = min(nearest, (float(np.sqrt(max(0.0, sum(part(x, y) + part(y, x) for x, y in pairs)))), sum(p.values())))
        assert (r["word_distance"], r["word_share"]) == pytest.approx(nearest, abs=1e-6)

    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(key" in plan and not re.search(r"hashpartitioning\([^)]*word", plan)
