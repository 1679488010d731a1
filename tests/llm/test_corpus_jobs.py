"""Corpus jobs on small rows built here, against plain Python versions of their results."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import exact_duplicates, mixing, near_duplicates, packing, personal_data, quality, repeated_passages, shards, token_counts, toxicity
from tessera.session import settings

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, digest string, part string, root string, tokens string"


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(pick.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, white space of all kinds, nulls, a very long text, a repeated row."""
    base, shared = prose(1, 300), prose(2, 120)
    near = base.split()
    near[150] = "changed"
    texts = [base, base.replace(" ", "\t", 3), " ".join(near), None, "", "  ", "one two", "one two", f"{prose(3, 60)} {shared}", f"{shared} {prose(4, 60)}",
             prose(5, 9000), "ü▁ x <|endoftext|>  <s>　ß\n\n y ", "a" * 900, f"{prose(6, 30)} call +1 (555) 010-9999 or mail a.b@c.example"]
    found = [(i, t, None if i % 5 == 0 else "en", "s" if i % 2 else None, 1, "x", "x", "x", "x", "x") for i, t in enumerate(texts)]
    return [*found, found[7], (None, "no id here", "en", "s", 1, "x", "x", "x", "x", "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def text_of(row):
    return row[1] or ""


def test_exact_duplicates(docs, rows):
    for digest in (exact_duplicates.sha256, lambda text: F.length(text).cast("string")):  # the second one collides
        got = exact_duplicates.exact_duplicates(docs, digest=digest, files_per_batch=1).collect()
        assert len(got) == len(rows)
        assert {r.doc_id: r.keep_id for r in got if r.doc_id in (0, 1, 2, 3, 4, 6, 7)} == {0: 0, 1: 0, 2: 2, 3: 3, 4: 3, 6: 6, 7: 6}
        assert sum(r.kept for r in got) == len({r.text_sha256 for r in got})
        assert all(r.group_size == 3 for r in got if r.doc_id in (6, 7))


def test_exact_duplicates_of_several_sources(docs, rows):
    both = docs.union(docs)
    got = exact_duplicates.exact_duplicates(both, locator=lambda: F.col("source")).collect()
    assert len(got) == 2 * len(rows) and sum(r.kept for r in got) == len({r.text_sha256 for r in got})


def test_only_texts_seen_more_than_once_are_shuffled(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/docs")
    spark.createDataFrame([("14", 2), ("7", 5), ("300", 1)], "digest string, seen long").write.parquet(f"{tmp_path}/known")
    hits = spark.read.parquet(f"{tmp_path}/known").where("seen > 1").select("digest")
    texts = spark.read.parquet(f"{tmp_path}/docs").select(F.length("text").cast("string").alias("digest"), F.col("text").alias("content"))
    with settings(spark, exact_duplicates.key_filter(2)):
        plan = exact_duplicates.shared_digests(texts, hits)._jdf.queryExecution().executedPlan().toString()
    scan = plan.index("might_contain")
    assert "Exchange hashpartitioning(digest" in plan[:scan] and "[text#" in plan[scan:]


def test_exact_duplicates_by_numbers_that_collide(spark):
    """Missing texts and repeated ids too, with a digest that is a number or missing."""
    texts = ["one", "two", "one", "three", None, "", "four", "five", "two"]
    df = spark.createDataFrame([(i // 2 if i else None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = exact_duplicates.exact_duplicates(df, digest=lambda text: F.nullif(F.length(text), F.lit(5))).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == Counter([
        (None, None, 2, True), (1, None, 2, False), (0, 0, 2, True), (4, 0, 2, False), (2, 2, 2, True), (2, 2, 2, False), (3, 3, 1, True), (3, 3, 1, True)])


def test_near_duplicates(docs):
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert (got[0].class_id, got[1].class_id, got[2].class_id) == (0, 0, 2)
    assert got[0].group_id == got[1].group_id == got[2].group_id == 0 and got[2].n_links == 1
    assert got[3].class_id == got[4].class_id == got[5].class_id == 3
    assert got[10].n_links == 0 and got[None].class_id is None


def grams_of(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def brute_links(texts, threshold=0.8):
    sets = [grams_of(t) for t in texts]
    links = Counter()
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= threshold * len(a | b) and a != b:
                links.update((i, j))
    return links


@pytest.mark.parametrize("n, step", [(600, 6), (120, 0)])
def test_links_of_large_groups(spark, n, step, monkeypatch):
    """A chain, where each text is like its neighbours only, and variants of one text, where all are alike."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    words, pick = prose(1, 4000).split(), random.Random(5)
    texts = []
    for i in range(n):
        part = words[i * step:i * step + 120]
        if not step:
            part[pick.randrange(120)] = f"w{i}"
        texts.append(" ".join(part))
    seen = []
    units = near_duplicates.comparison_units
    monkeypatch.setattr(near_duplicates, "comparison_units", lambda *tables: seen.append(units(*tables)) or seen[-1])
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    want = brute_links(texts)
    assert sum(want.values()) > 200 and {i: r.n_links for i, r in got.items()} == {i: want[i] for i in range(n)}
    assert {r.group_id for r in got.values()} == {0}
    assert (seen[0].where("pos >= 0").count() > 0) == (step > 0)
    if step:  # far fewer than the 179,700 pairs of the group
        assert seen[0].groupBy("unit").count().selectExpr("sum(count * (count - 1) / 2)").first()[0] < 30_000


@pytest.mark.parametrize("common", [repeated_passages.COMMON, 2])
def test_repeated_passages(docs, rows, monkeypatch, common):
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    length = 400
    data = [text_of(r).encode() for r in rows]
    seen = Counter(b[i:i + length] for b in data for i in range(len(b) - length + 1))
    want = Counter()
    for row, b in zip(rows, data):
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = True
        want[row[0], int(gone.sum()), hashlib.sha256(np.frombuffer(b, np.uint8)[~gone].tobytes()).hexdigest()] += 1
    got = repeated_passages.without_repeats(docs, length).collect()
    assert Counter((r.doc_id, r.n_removed, r.kept_sha256) for r in got) == want
    assert sum(r.n_removed for r in got) > 1500


def test_common_passage_is_not_gathered_in_one_task(spark, monkeypatch):
    """One line, made up for the test, fills all texts."""
    line = prose(7, 20) + "\n"
    docs = spark.createDataFrame([(i, f"{i} " + line * 1000) for i in range(16)], "doc_id long, text string")
    stored, parts = repeated_passages.stored, {}

    def watched(df, name):
        table = stored(df, name)
        parts[name] = [r["count"] for r in table.groupBy(F.input_file_name()).count().collect()]
        return table

    monkeypatch.setattr(repeated_passages, "stored", watched)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):  # as if all tables were large
        got = repeated_passages.without_repeats(docs).collect()
    assert all(r.n_bytes - r.n_removed < 10 for r in got) and len(got) == 16
    assert sum(parts["repeated-phrases"]) > 10_000
    assert max(parts["repeated-phrases"]) < sum(parts["repeated-phrases"]) / 2


def test_token_counts_and_packing(docs, rows):
    import sentencepiece
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    model = os.path.join(folder, "piece_bpe_32k.model")
    pieces = sentencepiece.SentencePieceProcessor(model_file=model)
    got = token_counts.token_counts(docs, model, frequent=50).collect()
    assert Counter((r.doc_id, r.n_tokens) for r in got) == Counter((r[0], len(pieces.encode(text_of(r)))) for r in rows)

    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ids = {r[0]: np.array(tokenizer.encode(text_of(r), add_special_tokens=False).ids + [1], np.uint32) for r in rows}
    packed = packing.packed_sequences(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    assert all(zlib.crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes()) == p.ids_crc32 for p in packed)
    assert sum(p.length for p in packed) == sum(len(ids[r[0]]) for r in rows)
    ends = Counter()
    for p in sorted(packed, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
    assert max(ends.values()) <= 2048


def test_packing_cuts_where_nothing_fits():
    cuts, slots = packing.pack_lengths({1100: 50})
    assert cuts == {1100: 50}
    assert {s[4] for s in slots} == {1024, 2048}


def test_shards(docs, rows):
    got = shards.balanced_shards(docs, 3).collect()
    assert len(got) == len(rows)
    assert sum(r.size for r in got) == sum(len(text_of(r).encode()) + 1 for r in rows)
    for shard in {r.shard for r in got}:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))


def test_quality_follows_the_group(spark):
    plain = [(i, prose(i, 80), "en", "s") for i in range(40)]
    noisy = [(100 + i, prose(i, 80).replace(" ", "$$ "), "en", "code") for i in range(40)]  # signs are usual in this source
    odd = [(200, prose(7, 80).replace(" ", "$$ "), "en", "s"), (201, None, None, None), (202, "word " * 90, "en", "s"),
           (203, " ".join(w + " " + w for w in prose(8, 60).split()), "en", "s"), (204, prose(9, 80), None, "s"), (205, prose(9, 80).replace(" ", "$$ "), "", "s")]
    df = spark.createDataFrame(plain + noisy + odd, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in quality.quality_verdicts(df).collect()}
    assert all(got[r[0]].kept for r in plain + noisy)
    # doubled words aren't usual here; a missing language isn't the empty one, so both texts are alone in their groups
    assert not got[203].kept and not got[203].base_failed and got[204].kept and got[205].kept
    assert not got[200].kept and not got[200].base_failed and got[201].base_failed
    assert (got[202].n_words, got[202].n_repeat_words, got[202].base_failed) == (90, 90, True)


def test_personal_data(docs):
    got = {r.doc_id: r for r in personal_data.personal_data(docs).collect()}
    assert (got[13].n_email, got[13].n_phone, got[13].n_ip) == (1, 1, 0) and got[3].spans == ""
    # made-up numbers and addresses at the borders of the patterns
    spans = personal_data.joined(personal_data.pattern_spans("x@y 1.2.3.256 1.2.3.4 @b.c@d.ee 4111 1111 1111 1111 +12345678"))
    assert spans == "ip:14:21,email:23:31,card:32:51"


def test_equal_tokens_share_their_label():
    # made-up secret: named once, and bare far from there
    text = 'password=ab12cd34ef56 and then ' + "word " * 50 + "ab12cd34ef56"
    nodes = personal_data.token_nodes(text, [])
    assert len(personal_data.edges([nodes_as_rows(nodes)])[1]) == 1


def test_late_tokens_teach_the_field(spark):
    # made-up secrets, named once behind a hundred numbers and bare at the end
    keys = [f"{zlib.crc32(b'%d' % i):08x}{zlib.crc32(b'x%d' % i):08x}" for i in range(60)]
    texts = [(i, " ".join(str(7 * k + i) for k in range(100)) + f" api_key={key} and then some words {key}") for i, key in enumerate(keys)]
    got = personal_data.personal_data(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sum(r.spans.count("secret") == 2 for r in got) > 50


def nodes_as_rows(nodes):
    return [dict(zip(personal_data.NODE.names, n)) for n in nodes]


def test_toxicity_of_held_out_texts(spark):
    # made-up words stand for insults
    bad = ["grubnok", "flimwort", "zadpole"]
    texts = [(i, prose(i, 40) + (" " + bad[i % 3] if i % 4 == 0 else "") + " " + prose(i + 5000, 20)) for i in range(600)]
    df = spark.createDataFrame([*texts, (9001, None), (9002, "gru.bn-ok")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in texts], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity_scores(df, labels).collect()}
    tested = [i for i, _ in texts if got[i].held_out]
    assert sum(got[i].predicted == int(i % 4 == 0) for i in tested) > 0.95 * len(tested)
    assert got[9001].predicted == 0 and got[9002].score > got[9001].score


def test_toxicity_learns_from_long_texts(spark):
    # a made-up word stands for an insult that only long texts have
    texts = [(i, prose(i, 1200) + (" grubnok " if i % 4 == 0 else " ") + prose(i + 5000, 20)) for i in range(200)]
    df = spark.createDataFrame([*texts, (9001, "you grubnok there"), (9002, "you are there")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in texts], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity_scores(df, labels).collect()}
    assert (got[9001].predicted, got[9002].predicted) == (1, 0)


def test_mix_meets_its_targets(spark, docs, rows):
    texts = [(i, prose(i, 50), "en" if i % 10 else "de", "big" if i % 3 else "small") for i in range(600)]
    df = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")
    got = mixing.mixed_sample(df, temper=0.5).toPandas()
    for column in ("lang", "source"):
        now = got.groupby(column).tokens.sum() ** 0.5
        raked = (got.tokens * got.weight).groupby(got[column]).sum() / got.tokens.sum()
        assert abs(raked - now / now.sum()).max() < 0.01
    assert abs((got.tokens * got.probability).sum() / got.tokens.sum() - mixing.BUDGET) < 0.02
    odd = mixing.mixed_sample(docs).collect()
    assert Counter((r.doc_id, r.lang, r.source) for r in odd) == Counter((r[0], r[2], r[3]) for r in rows)


def test_full_cells_leave_the_mix_on_target(spark):
    # a rare source that is wanted more often than it occurs, and one that just suffices
    texts = [(i, prose(i, 50), "en" if i % 7 else "de", "rare" if i % 100 == 0 else "some" if i % 10 == 1 else "big") for i in range(1000)]
    df = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")
    got = mixing.mixed_sample(df, temper=0.3, topics=3).toPandas()
    drawn = got.tokens * got.probability
    assert abs(drawn.sum() / got.tokens.sum() - mixing.BUDGET) < 0.001 and got.probability.max() <= 1
    for column in ("source", "lang", "topic"):
        have = got.groupby(column).tokens.sum()
        target, left = have ** 0.3, mixing.BUDGET * have.sum()
        want = have * 0.0
        while True:  # plain water filling
            free = want == 0
            now = target[free] / target[free].sum() * (left - want.sum())
            if (now <= have[free]).all():
                want[free] = now
                break
            want[now.index[now > have[free]]] = have[now.index[now > have[free]]]
        assert abs(drawn.groupby(got[column]).sum() - want).max() < 0.01 * left, column


def test_topics_of_long_texts(spark):
    words = [prose(k, 30).split() for k in range(2)]
    texts = [(i, " ".join(random.Random(i).choices(words[i % 2], k=4000 if i % 2 else 60)), "en", "s") for i in range(60)]
    df = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")
    assert min(len(t[1]) for t in texts[1::2]) > 20_000
    topic = {r.doc_id: r.topic for r in mixing.mixed_sample(df, topics=2).collect()}
    assert {topic[i] for i in range(0, 60, 2)} != {topic[i] for i in range(1, 60, 2)}
    assert len(set(topic.values())) == 2 and all(topic[i] == topic[i % 2] for i in topic)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    folder = os.environ["TOKENIZER_DIR"]
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (exact_duplicates.exact_duplicates(none), near_duplicates.near_duplicates(none), repeated_passages.without_repeats(none),
                   token_counts.token_counts(none, os.path.join(folder, "piece_bpe_32k.model")), packing.packed_sequences(none, os.path.join(folder, "byte_bpe_50k.tiktoken")),
                   shards.balanced_shards(none), quality.quality_verdicts(none), personal_data.personal_data(none), toxicity.toxicity_scores(none, labels), mixing.mixed_sample(none)):
        assert result.count() == 0


def test_stages_tell_rows_apart_by_text(spark):
    import corpus_pipeline
    good, other = prose(1, 80), prose(2, 80)
    rows = [(1, good), (1, good), (1, "too short"), (None, good), (None, other), (None, None), (2, other + " "), (3, good.replace(" ", "  "))]
    df = spark.createDataFrame([(i, t, "en", "s", "clash") for i, t in rows], "doc_id long, text string, lang string, source string, key string")
    judged = corpus_pipeline.pass_quality_rules(spark, df, "")
    assert judged.columns == df.columns
    assert Counter((r.doc_id, r.text) for r in judged.collect()) == Counter(r for r in rows if r[1] and r[1] != "too short")
    single = corpus_pipeline.drop_exact_copies(spark, corpus_pipeline.stored(judged, "judged"), "").collect()
    assert Counter((r.doc_id, r.text) for r in single) == Counter([(None, good), (None, other), (2, other + " ")])


def test_near_copies_under_shared_and_missing_ids(spark):
    import corpus_pipeline
    base, other, third = prose(1, 200), prose(2, 200), prose(3, 200)
    rows = [(1, base), (5, base + " end"), (5, other), (None, base + " more"), (None, third), (None, third + " end")]
    df = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], "doc_id long, text string, lang string, source string")
    got = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, df, "").collect()]
    assert len(got) == 3 and {(1, base), (5, other)} < set(got)
    assert sum(i is None and t.startswith(third) for i, t in got) == 1
    found = Counter((r.doc_id, r.group_id, r.n_links) for r in near_duplicates.near_duplicates(df).collect())
    assert found == Counter([(1, 1, 2), (5, 1, 2), (5, 5, 0), (None, None, 0), (None, None, 0), (None, None, 0)])


def test_long_tokens_take_linear_time():
    for text in ("x" * 2_000_000 + " 1", "1" + "!" * 1_000_000 + "a", "0" * 5000 + ".1.2.3"):
        assert len(personal_data.token_nodes(text, personal_data.pattern_spans(text))) == 1


def test_pipeline(spark, data_root):
    import corpus_pipeline
    packed = corpus_pipeline.run(spark, f"{data_root}/odd")
    assert packed.count() > 100
