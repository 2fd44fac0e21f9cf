"""Document operators on small made-up rows, against brute force and round trips.

Every operator also gets the awkward rows below: nulls in all columns, empty and blank
texts, a very long text, repeated rows, and extra columns named like its own output.
"""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import language, memory, mixing, near_duplicates, packing, sharding, toxicity, token_counts, winnowing

# Made-up words; the last ones of each list stand for insults.
CLEAN = "river stone light meadow harbour window garden silver morning letter".split()
RUDE = "gromblat gromblet gromblit gromblot gromblut gromblarn".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, slot long, draw string"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def awkward(spark):
    texts = [None, "", " \n\t", "one", "Zwei Wörter", "long text " * 60_000, "twice the same row", "twice the same row",
             "<|endoftext|> inside", "1234 !!!", "漢字 かな 🙂"]
    rows = [(i if i != 7 else 6, t, None, None if i % 3 else "a", None, 1.0, None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None,) * 8], SCHEMA)


def sentence(pick, words, count):
    return " ".join(pick.choice(words) for _ in range(count))


def test_token_counts_of_all_prefixes_match_the_tokenizer():
    pick = random.Random(7)
    path = vocabulary("byte_bpe_50k.json")
    counter, reference = token_counts.PrefixCounter(path), Tokenizer.from_file(path)
    parts = ["a", "the", "'", "'ll", "'re", " ", "  ", "\n", "\t", "\x1c", "\xa0", "é", "漢", "🙂", "12", "!", "====",
             "<|endoftext|>", "<|end"]
    for _ in range(400):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 9)))
        found = [len(reference.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert counter.prefixes(text).tolist() == found, repr(text)
        assert counter.count(text) == found[-1], repr(text)


def test_token_budget_without_encoding_again(spark):
    path = vocabulary("byte_bpe_50k.json")
    docs = awkward(spark).where("length(text) < 100 or text is null")
    counted = token_counts.count_tokens(docs, path, limit=3)
    assert set(counted.columns) == {*docs.columns, "n_bytes", "n_tokens", "over_limit"}
    table = token_counts.prefix_token_counts(F.col("text"), path)
    rows = counted.withColumn("fits", token_counts.chars_within_budget(table, 3)).collect()
    reference = Tokenizer.from_file(path)
    for r in rows:
        text = r["text"] or ""
        assert r["n_tokens"] == len(reference.encode(text, add_special_tokens=False).ids)
        assert len(reference.encode(text[: r["fits"]], add_special_tokens=False).ids) <= 3
        assert r["over_limit"] == (r["fits"] < len(text))


def test_packed_sequences_restore_every_document(spark):
    path, capacity = vocabulary("word_bpe_49k.json"), 64
    docs = awkward(spark).where("length(text) < 100 or text is null").union(
        spark.createDataFrame([(100 + i, sentence(random.Random(i), CLEAN, 7 * i), *[None] * 6) for i in range(30)], SCHEMA))
    packed = packing.pack_documents(docs, path, capacity, end_id=1, with_ids=True)
    sequences = {r["sequence_id"]: r["ids"] for r in packing.assemble_sequences(packed).collect()}
    pieces = packed.collect()
    assert max(map(len, sequences.values())) <= capacity
    assert sum(map(len, sequences.values())) == sum(p["length"] for p in pieces)
    reference, found = Tokenizer.from_file(path), {}
    for p in sorted(pieces, key=lambda p: p["piece"]):
        part = sequences[p["sequence_id"]][p["offset"] : p["offset"] + p["length"]]
        assert part == p["ids"]
        found.setdefault(p["doc_id"], []).extend(part)
    for r in docs.where("doc_id is not null and doc_id <> 6").collect():
        ids = reference.encode(r["text"] or "", add_special_tokens=False).ids
        assert found[r["doc_id"]] == [*ids, 1]
    assert len(sequences) <= sum(map(len, sequences.values())) / capacity + 2


def test_two_pieces_replace_the_smallest_where_they_fit_better():
    # 6 + 3 leaves one place; swapping the 3 for 2 + 2 fills the sequence.
    runs = packing.plan_packing({6: 1, 3: 1, 2: 2}, 10)
    first = sorted(r.length for r in runs if r.sequence == 0 for _ in range(r.copies))
    assert first == [2, 2, 6]


def _true_groups(texts, words, percent):
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        size = min(words, len(own))
        sets.append({tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("part_members", [4096, 8])
def test_near_duplicates_match_brute_force(spark, part_members):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = [pick.choice(words) for _ in range(90)]
        for _ in range(8):
            copy = list(base)
            for _ in range(pick.randint(0, 4)):
                copy[pick.randrange(90)] = pick.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", "one two", "one TWO", "one two three"]
    rule = near_duplicates.NearDuplicates(3, 85, part_members=part_members)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs, rule).collect()
    assert [r["component_id"] for r in sorted(found)] == _true_groups(texts, 3, 85)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_near_duplicates_take_awkward_rows(spark):
    docs = awkward(spark)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_winnowing_keeps_window_minima_and_finds_shared_passages():
    pick = random.Random(5)
    text = "".join(pick.choice("ab ") for _ in range(700))
    hashes, positions = winnowing.winnow(text)
    # Brute force: hash of every run, then the rightmost minimum of every window.
    runs = [int(winnowing.winnow(text[i : i + winnowing.GRAM])[0][0]) for i in range(len(text) - winnowing.GRAM + 1)]
    expected = {}
    for i in range(len(runs) - winnowing.WINDOW + 1):
        at = min(range(i, i + winnowing.WINDOW), key=lambda j: (runs[j], -j))
        expected[at] = runs[at]
    assert dict(zip(positions.tolist(), hashes.tolist(), strict=True)) == expected
    passage = sentence(pick, CLEAN, 40)[: winnowing.GUARANTEED]
    one, other = (set(winnowing.winnow(sentence(pick, CLEAN, n) + passage + "!" * n)[0].tolist()) for n in (20, 33))
    assert one & other


def test_short_texts_resemble_their_edited_copies(spark):
    pick = random.Random(6)
    texts = [sentence(pick, CLEAN, 30)[:n] for n in range(20, 131)]
    rows = [(t, t[: len(t) - len(t) // 4] + "".join(pick.choice("xyz") for _ in range(len(t) // 4))) for t in texts]
    own, edited = (winnowing.fingerprint(F.col(c))["hashes"] for c in ("text", "edited"))
    alike = spark.createDataFrame(rows, "text string, edited string").select(winnowing.likeness(own, edited)).collect()
    assert min(r[0] for r in alike) > 0 and sum(r[0] for r in alike) > 0.5 * len(alike)


def test_fingerprints_of_awkward_rows(spark):
    own = winnowing.fingerprint(F.col("text"))
    rows = awkward(spark).select("text", own.alias("f")).select("text", "f", winnowing.likeness(
        F.col("f.hashes"), F.col("f.hashes")).alias("same")).collect()
    assert all(r["same"] == 1 and bool(r["f"]["hashes"]) == bool(r["text"]) for r in rows)


def test_shards_move_only_into_changed_subtrees(spark):
    cluster = sharding.even_cluster(2, 3, 4)
    keys = spark.range(24_000).withColumn("text", F.lit("x"))
    placed = sharding.assign_shards(keys, "id", cluster).withColumn(
        "next", sharding.shard_of(F.col("id"), sharding.grown(cluster))).collect()
    assert all(r["next"] in (r["shard"], 24) for r in placed)
    sizes = Counter(r["shard"] for r in placed)
    assert set(sizes) == set(range(24)) and max(sizes.values()) < 1200 and min(sizes.values()) > 800
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in placed if r["shard"] == shard) == list(range(size))
    heavier = [sharding.Shard(s.region, s.rack, s.number, 3.0 if s.number == 0 else 1.0) for s in cluster]
    moved = keys.select(sharding.shard_of(F.col("id"), cluster).alias("a"), sharding.shard_of(F.col("id"), heavier).alias("b"))
    # Rows that stay in region 0's untouched racks keep their shard.
    assert moved.where("a <> b and a between 4 and 11 and b between 4 and 11").count() == 0
    odd = sharding.assign_shards(awkward(spark), "doc_id", cluster)
    assert odd.count() == 12 and odd.where("slot is null or shard is null").count() == 0


def test_mixing_meets_its_targets(spark):
    sizes = {"big": 3000, "mid": 600, "small": 300, None: 150}
    rows = [(i, s, 100) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long")
    mix = mixing.Mix(evenness=0.99, most_repeats=2.5, block_tokens=50_000)
    drawn = mixing.mix_sources(docs, F.col("n"), mix).select("doc_id", "source", "draw.*").collect()
    times = Counter(r["doc_id"] for r in drawn)
    assert set(times) == set(range(len(rows))) and max(times.values()) == 3
    per_source = Counter(r["source"] for r in drawn)
    assert per_source["big"] == 3000 and per_source[None] == pytest.approx(2.5 * 150, abs=1)
    assert len({(r["doc_id"], r["turn"]) for r in drawn}) == len(drawn)
    for source, count in per_source.items():
        weight = next(r["weight"] for r in drawn if r["source"] == source)
        assert count / len(drawn) == pytest.approx(weight, abs=0.001)
    budget = mixing.Mix(evenness=1.0, most_repeats=1.0, budget=100_000)
    part = mixing.mix_sources(docs, F.col("n"), budget)
    assert part.count() == pytest.approx(1000, abs=4)
    # A budget never repeats documents beyond the limit.
    large = mixing.mix_sources(docs, F.col("n"), mixing.Mix(most_repeats=2.0, budget=10**7))
    assert set(Counter(r["doc_id"] for r in large.collect()).values()) == {2}
    odd = awkward(spark)
    assert mixing.mix_sources(odd, F.lit(1)).columns == odd.columns
    assert mixing.mix_sources(odd.limit(0), F.lit(1)).count() == 0


def test_sources_are_weighed_in_tokens(spark):
    # The same tokens in a script with two bytes a letter weigh as much.
    rows = [(i, ("river stone " if i % 2 else "река камень ") * 20, "ab"[i % 2]) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    counted = mixing.with_token_counts(docs, vocabulary("word_bpe_49k.json"), "n")
    reference = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    sizes = {s: len(reference.encode(t, add_special_tokens=False).ids) + 1 for _, t, s in rows[:2]}
    weights = {r["source"]: r["draw"]["weight"] for r in mixing.mix_sources(counted, F.col("n"), mixing.Mix(evenness=1.0, most_repeats=1.0)).collect()}
    assert weights == {s: pytest.approx(n / sum(sizes.values())) for s, n in sizes.items()}


@pytest.mark.parametrize("seed", range(1, 5))
def test_toxicity_of_unseen_spellings(seed):
    pick = random.Random(seed)
    toxic = [f"{sentence(pick, CLEAN, 40)} {pick.choice(RUDE[:4])}, {sentence(pick, CLEAN, 20)}" for _ in range(60)]
    clean = [sentence(pick, CLEAN, pick.randint(0, 80)) for _ in range(60)]
    scorer = toxicity.Scorer(toxicity.train(toxic + clean, [1] * 60 + [0] * 60))
    for word in RUDE[4:]:  # never seen in training
        assert scorer.score(f"{sentence(pick, CLEAN, 300)} {word.upper()}! {sentence(pick, CLEAN, 300)}") >= 0.7
    assert max(scorer.score(sentence(pick, CLEAN, 400)) for _ in range(20)) < 0.5
    assert all(0 <= scorer.score(t) < 0.7 for t in (None, "", "!!!", "漢字"))


def test_a_process_keeps_one_model():
    first = memory.for_process(Counter, "abc")
    assert memory.for_process(Counter, "abc") is first
    memory.for_process(Counter, "x")
    assert memory.for_process(Counter, "abc") is not first
    lengths = memory.Memory(len, 10)
    assert [lengths[w] for w in ("a" * n for n in range(25))] == list(range(25)) and len(lengths) <= 10 and "a" in lengths


def test_toxicity_learns_every_insult_of_a_document():
    pick = random.Random(2)
    insults = "gromblat vexiru plonquist dazzog kwimbery ushtofel".split()  # made up for the test
    toxic = [" ".join(f"{sentence(pick, CLEAN, 10)} {word}" for word in pick.sample(insults, 3)) for _ in range(40)]
    clean = [sentence(pick, CLEAN, pick.randint(5, 80)) for _ in range(80)]
    scorer = toxicity.Scorer(toxicity.train(toxic + clean, [1] * 40 + [0] * 80))
    assert all(scorer.score(f"{sentence(pick, CLEAN, 50)} {word}.") >= 0.7 for word in insults)
    assert max(scorer.score(sentence(pick, CLEAN, 400)) for _ in range(20)) < 0.5


def test_toxicity_takes_awkward_rows(spark):
    labels = spark.createDataFrame([(3, 1), (4, 0), (5, None), (None, 1)], "doc_id long, toxic int")
    docs = awkward(spark)
    model = toxicity.train_from_labels(docs, labels)
    scores = docs.select(toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()
    assert len(scores) == 12 and all(0 <= r["s"] <= 1 for r in scores)
    untrained = toxicity.train_from_labels(docs, labels.limit(0))
    assert toxicity.drop_toxic(docs, untrained).columns == docs.columns


def test_languages_by_profile(spark):
    pick = random.Random(2)
    own = {"xx": "kalo mikalo talomi".split(), "yy": "brunst schtrun gurscht".split(), None: ["kalo"]}
    rows = [(i, sentence(pick, own[name], 12), name) for i, name in enumerate([*own] * 10)]
    known = language.learn_prototypes(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert known.languages == ("xx", "yy")
    names, scores = known.predict(["TALOMI kalo!", "gurscht", None, "", "12 !?"])
    assert names == ["xx", "yy", "und", "und", "und"] and scores[0] > 0.5 and not scores[2:].any()
    # Profiles are sums of bound letter vectors, whatever else is in the batch.
    alone, together = language.profiles(["kalo"]), language.profiles(["漢字", "kalo", "x" * 5])
    assert np.array_equal(alone[0], together[1])
    unlearned = ["Все люди рождаются свободными и равными", "gurb flim sodwep hagnif trebwul zedhop mulgit", "漢字漢字漢字漢字"]
    mixed = spark.createDataFrame([(t,) for t in [*unlearned, "kalo", "Gurscht brunst!", "mikalo talomi " * 50]], "text string")
    assert [r["text"][:4] for r in language.drop_unidentified(mixed, known).collect()] == ["kalo", "Gurs", "mika"]
    docs = awkward(spark)
    kept = language.drop_unidentified(docs, known)
    assert kept.columns == docs.columns and kept.where("text = '' or text is null or text like '1234%'").count() == 0
    assert language.learn_prototypes(docs).predict(["a"])[0] == ["und"]
