"""Document operators against plain re-computations on small made-up rows, odd ones included."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderflow.llm import (bwt, decontamination, exact_dedup, groups, language_id, line_dedup, mixing, near_duplicates, sharding,
                           substring_dedup, suffix_dedup, token_counts)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_rows():
    """Invented documents: copies, near copies, shared passages, NULLs, blanks, repeated rows and ids."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(2, 7)))
    shared = " ".join(word() for _ in range(70))
    rows = []
    for i in range(60):
        text = " ".join(word() for _ in range(rng.randrange(1, 150)))
        if i % 4 == 0:
            text += "\n" + shared + "\n" + " ".join(word() for _ in range(40))
        rows.append([i, text])
    rows += [[100 + i, rows[i][1]] for i in range(0, 20, 2)]
    rows += [[200 + i, rows[i][1] + " " + word()] for i in range(0, 40, 4)]
    rows += [[300, None], [301, ""], [302, " \n\t "], [303, "12 34"], [304, "x" * 900], [305, "ab " * 300], [None, rows[8][1]], [7, rows[8][1]]]
    rows += [list(rows[4]), list(rows[4])]
    return [(d, t, ("en", "de", None)[i % 3], ("b", "a", None, "c")[i % 4], None if t is None else len(t), 0.5) for i, (d, t) in enumerate(rows)]


ROWS = made_up_rows()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def results(df):
    return Counter(tuple(r) for r in df.collect())


def rank(doc_id):
    return -1 if doc_id is None else doc_id


def test_exact_duplicates_keep_the_largest_id(docs, nothing):
    groups = defaultdict(list)
    for d, t, *_ in ROWS:
        groups[t or ""].append(d)
    got = exact_dedup.exact_duplicates(docs).collect()
    assert len(got) == len(ROWS)
    by_text = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in got:
        ids = by_text[r["text_sha256"]]
        assert (rank(r["keep_id"]), r["group_size"]) == (max(map(rank, ids)), len(ids))
    assert Counter(r["text_sha256"] for r in got if r["kept"]) == Counter(by_text.keys())
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_index_takes_additions_and_withdrawals(spark):
    digest = lambda x: hashlib.sha256(x).digest()
    first = spark.createDataFrame([(1, digest(b"a")), (2, digest(b"a")), (3, digest(b"b"))], "doc_id long, digest binary")
    index = exact_dedup.update_index(None, first)
    more = spark.createDataFrame([(9, digest(b"b")), (8, digest(b"c"))], "doc_id long, digest binary")
    gone = spark.createDataFrame([(digest(b"a"),), (digest(b"never stored"),)], "digest binary")
    got = {(bytes(r["digest"]), r["keep_id"], r["copies"]) for r in exact_dedup.update_index(index, more, gone).collect()}
    assert got == {(digest(b"b"), 9, 2), (digest(b"c"), 8, 1)}


def test_cuckoo_filter_grows_from_stored_keys():
    shard = exact_dedup.Shard(1)
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for k in keys:
        shard.add(k, 1, 1)
    assert all(k in shard.filter for k in keys)
    for k in keys[:1500]:
        shard.withdraw(k)
    assert all(k in shard.filter for k in keys[1500:]) and sum(k in shard.filter for k in keys[:1500]) < 30


def test_passages_of_earlier_documents_go(docs, nothing):
    window, first = 50, {}
    for d, t, *_ in sorted(ROWS, key=lambda r: rank(r[0])):
        words = WORD.findall(t or "")
        for i in range(len(words) - window + 1):
            first.setdefault(tuple(words[i:i + window]), rank(d))
    expected = Counter()
    for d, t, *_ in ROWS:
        words = WORD.findall(t or "")
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - window + 1):
            gone[i:i + window] |= first[tuple(words[i:i + window])] < rank(d)
        expected[(d, len(words), int(gone.sum()), " ".join(w for w, g in zip(words, gone) if not g))] += 1
    assert results(substring_dedup.without_repeated_passages(docs)) == expected
    assert substring_dedup.without_repeated_passages(nothing).count() == 0


def test_every_copy_of_an_earlier_passage_goes(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    passage, between = words("p", 60), words("y", 70)
    rows = [(1, f"{words('a', 80)} {passage} {words('b', 80)}"), (2, " ".join([words("x", 70), passage, between, passage, between, passage])),
            (2, f"{between} {passage} {between}")]
    got = substring_dedup.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(tuple(r) for r in got.select("doc_id", "n_words", "n_removed").collect()) == [(1, 220, 0), (2, 200, 60), (2, 390, 180)]


@pytest.mark.parametrize("most_bytes", [8_000_000, 300])
def test_repeated_strings_go(docs, nothing, monkeypatch, most_bytes):
    monkeypatch.setattr(suffix_dedup, "MOST_BYTES", most_bytes)
    window = 200
    often = Counter(b[i:i + window] for _, t, *_ in ROWS for b in [(t or "").encode()] for i in range(len(b) - window + 1))
    expected = Counter()
    for d, t, *_ in ROWS:
        raw = (t or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - window + 1):
            gone[i:i + window] |= often[raw[i:i + window]] > 1
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected[(d, len(raw), int(gone.sum()), spans, np.frombuffer(raw, np.uint8)[~gone].tobytes())] += 1
    got = Counter((r[0], r[1], r[2], r[3], bytes(r[4])) for r in suffix_dedup.without_repeated_strings(docs).collect())
    assert got == expected
    assert suffix_dedup.without_repeated_strings(nothing).count() == 0


def test_merged_transforms_find_repeated_windows():
    rng = random.Random(3)
    for _ in range(200):
        base = bytes(rng.choice(b"ab\0") for _ in range(60))
        strings = [base[a:a + rng.randrange(50)] + bytes(rng.choice(b"ab") for _ in range(rng.randrange(40))) for a in (rng.randrange(30) for _ in range(5))]
        often = Counter(s[i:i + 16] for s in strings for i in range(len(s) - 15))
        assert [list(x) for x in bwt.repeated_windows(strings, 16)] == [[i for i in range(len(s) - 15) if often[s[i:i + 16]] > 1] for s in strings]


@pytest.mark.parametrize("run", [1, 3])
def test_later_runs_of_lines_go(spark, run):
    rng = random.Random(5)
    rows = [(i, "\n".join(rng.choice(["a", "b", "", "é"]) for _ in range(rng.randrange(12)))) for i in range(80)] + [(None, "a\nb\na\nb"), (90, None)]
    first = {}
    for d, t in sorted(rows, key=lambda r: rank(r[0])):
        lines = [] if t is None else t.split("\n")
        for i in range(len(lines) - run + 1):
            first.setdefault(tuple(lines[i:i + run]), (rank(d), i))
    expected = Counter()
    for d, t in rows:
        lines = [] if t is None else t.split("\n")
        gone = {j for i in range(len(lines) - run + 1) if first[tuple(lines[i:i + run])] < (rank(d), i) for j in range(i, i + run)}
        expected[(d, len(lines), len(gone), None if t is None else "\n".join(x for i, x in enumerate(lines) if i not in gone))] += 1
    assert results(line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), run)) == expected


def test_long_repeated_lines_go_alone(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    long, short, half = words("a", 50), words("b", 49), words("c", 25)
    rows = [(1, "\n".join([long, "x", short, "y", half, half])), (2, long), (3, short), (4, f"new\n{half}\n{half}\nx"), (5, f"{half}\nx\n{long}\n{long}"), (6, f"x\n{short}")]
    got = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: (r["n_removed"], r["text"]) for r in got.collect()} == {
        1: (0, rows[0][1]), 2: (1, ""), 3: (0, short), 4: (2, "new\nx"), 5: (2, f"{half}\nx"), 6: (2, "")}


def check_links(found, sets):
    """Every link is one between similar texts, and the links connect all of a class."""
    by_doc = defaultdict(list)
    for d, shingles in sets:
        by_doc[rank(d)].append(shingles)
    alike = lambda a, b: any(x and y and len(x & y) >= 0.8 * len(x | y) for x in by_doc[a] for y in by_doc[b])
    clean = lambda x: max(x, -1)
    reached = {clean(r["copy_of"]): clean(r["copy_of"]) for r in found}

    def root(x):
        while reached[x] != x:
            x = reached[x]
        return x

    for r in found:
        for other in r["linked_to"]:
            assert alike(clean(r["copy_of"]), clean(other))
            reached[root(clean(r["copy_of"]))] = root(clean(other))
    classes = defaultdict(set)
    for r in found:
        classes[r["class_id"]].add(root(clean(r["copy_of"])))
    assert all(len(roots) == 1 for roots in classes.values())


def test_near_duplicates_match_all_pairs(docs, nothing):
    sets = []
    for d, t, *_ in ROWS:
        words = WORD.findall(t or "")
        sets.append((d, {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()))
    linked = [{j for j, (_, b) in enumerate(sets) if j != i and a and len(a & b) >= 0.8 * len(a | b)} for i, (_, a) in enumerate(sets)]
    lowest = [rank(d) for d, _ in sets]
    for _ in sets:
        lowest = [min([lowest[i], *(lowest[j] for j in linked[i])]) for i in range(len(sets))]
    found = near_duplicates.near_duplicate_classes(docs).collect()
    clean = lambda x: -1 if x < 0 else x
    assert Counter((clean(r["doc"]), clean(r["class_id"])) for r in found) == Counter((rank(d), lowest[i]) for i, (d, _) in enumerate(sets))
    check_links(found, sets)
    assert near_duplicates.near_duplicate_classes(nothing).count() == 0
    kept = near_duplicates.one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert kept.where("text is not null").groupBy("text").count().where("count > 1").isEmpty()


def test_groups_that_share_an_id_each_keep_a_document(spark):
    text = lambda name, last: " ".join([f"{name}{i}" for i in range(80)] + [last])
    rows = [(i, text(name, last)) for name, ids in (("a", (None, 5)), ("b", (None, 6)), ("c", (3, 8)), ("d", (3, 9))) for i, last in zip(ids, "xy")]
    kept = near_duplicates.one_of_each_class(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(tuple(r) for r in kept.collect()) == Counter(rows[::2])


@pytest.mark.parametrize("edges_per_task", [0, 50_000])
def test_connected_groups(spark, monkeypatch, edges_per_task):
    monkeypatch.setattr(groups, "EDGES_PER_TASK", edges_per_task)
    rng = random.Random(9)
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(300, 340)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(35)] + [(7, 7)]
    lowest = {n: n for e in edges for n in e}
    for _ in lowest:
        for a, b in edges:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    alone = set(lowest) - {n for a, b in edges if a != b for n in (a, b)}
    got = groups.connected_groups(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(tuple(r) for r in got) == sorted((n, low) for n, low in lowest.items() if n not in alone)
    assert groups.connected_groups(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


@pytest.mark.parametrize("block, bucket", [(7, 10), (3, 2), (1000, 5)])
def test_large_clusters_are_linked_block_by_block(spark, monkeypatch, block, bucket):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block)
    monkeypatch.setattr(near_duplicates, "BUCKET_SETS", bucket)
    monkeypatch.setattr(near_duplicates, "SPEAKERS", 2)
    # Thirty invented near copies, and a chain of texts in which only neighbours are similar; it starts at one of them.
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(words[:i] + ["new"] + words[i + 1:])) for i in range(30)]
    rows += [(100 + i, " ".join(words[15 * i:] + [f"x{j}" for j in range(15 * i)])) for i in range(12)]
    rows += [(900, " ".join(f"y{i}" for i in range(50)))]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc"]: r["class_id"] for r in found} == {d: 900 if d == 900 else 0 for d, _ in rows}
    check_links(found, [(d, {tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)}) for d, t in rows])


@pytest.mark.parametrize("block", [7, 1000])
def test_every_link_is_counted(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block)
    # Invented near copies, some of them twice, a chain in which only neighbours are similar, and texts without words.
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words[:i] + ["new"] + words[i + 1:]) for i in range(30)]
    texts += [*texts[:4], texts[0], *(" ".join(words[15 * i:] + [f"x{j}" for j in range(15 * i)]) for i in range(12)), "alone", "", None]
    sets = [{tuple((t or "").split()[i:i + 5]) for i in range(max(1, len((t or "").split()) - 4))} - {()} for t in texts]
    expected = {i: sum(j != i and len(a & b) >= 0.8 * len(a | b) > 0 for j, b in enumerate(sets)) for i, a in enumerate(sets)}
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc"]: r["n_links"] for r in found} == expected


def test_pairs_in_large_buckets_are_found(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_SETS", 1)
    rng, pairs = np.random.default_rng(11), 3000
    rows = []
    for i in range(pairs):
        tokens = rng.integers(0, 2**63, 100, dtype=np.uint64)
        rows += [(2 * i, near_duplicates.sketch(tokens[:90])), (2 * i + 1, near_duplicates.sketch(np.delete(tokens, np.s_[80:90])))]
    edges = near_duplicates.candidate_edges(spark.createDataFrame(rows, "id long, sketch binary"), 0.8, 0.999)
    found = edges.where("a = b + 1 and b % 2 = 0").distinct().count()
    assert found >= 0.999 * pairs


def test_benchmark_windows_are_found(spark, docs, nothing):
    passage = WORD.findall(ROWS[0][1])
    items = [("i2", " ".join(passage[-60:-45]).upper().replace("É", "é")), ("i1", "34"), ("i3", None), ("i4", "!!")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {r["doc_id"]: r for r in decontamination.find_passages(docs, benchmark, ["doc_id"]).collect()}
    assert got[303]["item_ids"] == ["i1"] and [tuple(h)[:2] for h in got[303]["hits"]] == [(3, 5)]
    assert got[0]["item_ids"] == ["i2"] and got[0]["hits"][0]["last_word"] - got[0]["hits"][0]["first_word"] == 14
    assert got[300]["n_words"] == 0 and got[300]["hits"] == []
    clean = decontamination.without_benchmark_passages(docs, benchmark)
    assert clean.columns == docs.columns and clean.where("doc_id in (0, 303)").isEmpty() and not clean.where("doc_id = 1").isEmpty()
    assert decontamination.without_benchmark_passages(nothing, benchmark).count() == 0


def test_columns_of_any_name_pass_decontamination(spark):
    docs = spark.createDataFrame([(1, "a b", 3, "x", b"r", ["i"], 0.5)], "doc_id long, text string, n_words int, hits string, raw binary, item_ids array<string>, `a.b` double")
    kept = decontamination.without_benchmark_passages(docs, spark.createDataFrame([("i", "c d")], "item_id string, text string"))
    assert kept.columns == docs.columns and kept.collect() == docs.collect()


def test_a_large_benchmark_takes_several_passes(spark, docs, monkeypatch):
    items = spark.createDataFrame([(str(i), t) for i, (_, t, *_) in enumerate(ROWS[:12])], "item_id string, text string")
    once = {r["doc_id"]: (r["item_ids"], r["hits"]) for r in decontamination.find_passages(docs, items, ["doc_id"]).collect()}
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 2_000)
    assert {r["doc_id"]: (r["item_ids"], r["hits"]) for r in decontamination.find_passages(docs, items, ["doc_id"]).collect()} == once


def test_targets_stop_at_twice_the_source():
    shares = mixing.source_targets({"b": 1000, None: 10_000, "a": 10_000})
    assert [s.source for s in shares] == ["a", "b", None]
    assert sum(s.target for s in shares) == pytest.approx(1.5 * 21_000)
    assert shares[1].target == 2000 and shares[0].target / shares[2].target == pytest.approx(1.5)


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000, 4097])
def test_block_permutation_is_one_to_one(n):
    assert sorted(mixing.permuted(np.arange(n), n, 5)) == list(range(n))


def test_mix_takes_no_document_more_than_twice(docs, nothing):
    mixed = mixing.mixed_documents(docs, length=16)
    assert mixed.columns == docs.columns
    taken = Counter()
    for r in mixed.collect():
        taken[(r["doc_id"], r["source"])] += len(WORD.findall(r["text"]))
    words = Counter()
    for d, t, _, s, *_ in {(r[0], r[1]): r for r in ROWS}.values():
        words[s] += len(WORD.findall(t or ""))
    assert sum(taken.values()) == pytest.approx(1.5 * sum(words.values()), rel=0.05)
    assert mixing.mixed_documents(nothing).count() == 0


def test_shards_are_even_and_keep_copies_together(docs, nothing):
    got = sharding.assign_shards(docs, 4).toPandas()
    assert len(got) == len(ROWS)
    size = got.groupby("shard")["size"].sum()
    assert len(size) == 4 and size.max() - size.min() < 0.1 * size.mean()
    assert got.groupby(["text_crc32", "size"])["shard"].nunique().max() == 1
    assert all(sorted(x["slot"]) == list(range(len(x))) for _, x in got.groupby("shard"))
    assert sharding.assign_shards(nothing, 4).count() == 0
    assert sharding.sharded_documents(docs, 4).columns == [*docs.columns, "shard"]


def test_best_fit_takes_the_tightest_shard():
    assert sharding.best_fit_decreasing([7, 6, 4, 3], 10) == [0, 1, 1, 0]
    assert sharding.best_fit_decreasing([7, 6, 4, 3], 10, limit=1) is None


def test_languages_are_told_apart(spark, docs, nothing):
    rng = random.Random(1)
    text = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(30))
    # Two invented languages with letters of their own.
    rows = [(i, text("aeioun") if i % 2 else text("krstzü"), "x1" if i % 2 else "x2", "s") for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    model = language_id.train_on(table, ~language_id.held_out())
    found = language_id.predict_languages(table, model).where(language_id_held_out()).select("document.lang", "lang_pred").collect()
    assert len(found) > 40 and all(a == b for a, b in found)
    odd = {r["document"]["doc_id"]: r for r in language_id.predict_languages(docs, model).where("document.doc_id >= 300").collect()}
    assert all(odd[i]["lang_pred"] == "und" and odd[i]["rejected"] for i in (300, 301, 302, 303))
    empty = language_id.train_on(nothing, F.lit(True))
    assert language_id.predict_languages(docs, empty).where("lang_pred != 'und'").isEmpty()


@pytest.mark.parametrize("text", ["½", "²", "Ⅷ", "12_3", "", None])
def test_signs_that_are_no_letters_have_no_language(text):
    model = language_id.train(["abc"] * 5, ["x"] * 5)
    assert model.predict(text) == ("und", 0.0) and model.predict("é")[0] == "x"


def test_training_rows_are_found_at_any_size():
    share = language_id.highest_hash(50_000_000_000, 1_500) / 2**63
    assert 1_500 < share * 50_000_000_000 < 2_000
    assert language_id.highest_hash(10, 1_500) == language_id.highest_hash(0, 1_500) == 2**63 - 1


def test_rare_languages_are_learned_and_long_texts_read_to_their_end(spark):
    # Invented languages: a common one, a rare one, and one whose letters come late in long texts.
    rows = [(i, "aeiou " * 20, "common") for i in range(3000)] + [(5000 + i, "krst " * 20, "rare") for i in range(3)]
    rows += [(6000 + i, "1 " * 2000 + "zxvq " * 400, "late") for i in range(5)]
    model = language_id.train_on(spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, lang string, source string"), F.lit(True), documents_limit=60)
    assert model.languages == ["common", "late", "rare"]
    assert [model.predict(t)[0] for t in ("krst krst", "aeiou", "zxvq zxvq")] == ["rare", "common", "late"]


def language_id_held_out():
    return F.crc32(F.col("document.doc_id").cast("string").cast("binary")) % 4 == 2


def test_chunked_counts_equal_whole_counts():
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    whole = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        counter = token_counts.ChunkedCounter(f.read(), chunk=300, overlap=20)
    rng = random.Random(1)
    for letters in ["ab ", "abc\n  é", "hello wrd", "日本語 x", "aaaab", "  a▁", "the cation 😀z", "a", "==-"] * 8:
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(2000)))
        assert counter.count_all([text]) == [len(whole.encode(text))]


def test_token_counts_of_odd_texts(docs):
    got = {r["doc_id"]: r for r in token_counts.token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()}
    assert (got[300]["n_tokens"], got[301]["n_tokens"], got[304]["n_bytes"]) == (0, 0, 900)
    assert zlib.crc32(b"") == 0 and len(got) == len({r[0] for r in ROWS})
