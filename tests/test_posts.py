from pyspark.sql import functions as F

from tessera.functions.text import line_tokens, text_tokens, words
from tessera.plans import posts as P
from tests.compare import assert_same, duck


def test_word_count_report(spark, data_dir, out_dir):
    assert_same(P.word_count_report(spark, data_dir, out_dir), duck(data_dir), P.WORD_COUNT_SQL)


def test_frequent_texts(spark, data_dir):
    assert_same(P.frequent_post_texts(spark, data_dir), duck(data_dir), P.FREQUENT_POST_TEXTS_SQL)


def python_trailing_split(line):
    parts = line.split(" ")
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and line != "":
        return []
    return parts


def test_scaled_word_count_against_python(spark, data_dir):
    texts = [r.text for r in spark.read.parquet(f"{data_dir}/posts.parquet").select("text").collect()]
    want = {}
    for t in texts:
        if t is None:
            continue
        for line in t.split("\n"):
            for tok in python_trailing_split(line):
                want[tok] = want.get(tok, 0) + 10
    got = {r.word: list(r.counts) for r in P.scaled_word_count(spark, data_dir).collect()}
    assert got == {k: [v] for k, v in want.items()}


def test_token_rules(spark):
    df = spark.createDataFrame([("",), ("   ",), ("a  b ",), (" a",), ("x\ty z",)], "t string")
    got = [r.k for r in df.select(line_tokens(F.col("t"), "drop_trailing").alias("k")).collect()]
    assert got == [[""], [], ["a", "", "b"], ["", "a"], ["x\ty", "z"]]
    got = [r.k for r in df.select(text_tokens(F.col("t"), "drop").alias("k")).collect()]
    assert got == [[], [], ["a", "b"], ["a"], ["x\ty", "z"]]


def test_words_lowercase_letters_digits(spark):
    # made-up text with punctuation, emoji, CJK and a tab
    df = spark.createDataFrame([("Héllo, World!\t#tag 42 東京x 🙂",), (None,)], "t string")
    got = [r.w for r in df.select(words(F.col("t")).alias("w")).collect()]
    assert got == [["héllo", "world", "tag", "42", "東京x"], []]


def test_post_clusters_laws(spark, data_root):
    import numpy as np

    from tessera.operators.text import tf_idf_vectors
    from tessera.plans.posts import post_tokens
    data_dir = f"{data_root}/sf0.01"
    clusters = {r.post_id: r.cluster for r in P.post_clusters(spark, data_dir).collect()}
    vecs = {r.post_id: r.features.toArray() for r in tf_idf_vectors(post_tokens(spark, data_dir)).collect()}
    assert set(clusters) == set(vecs) and all(0 <= c < 20 for c in clusters.values())
    ids = sorted(vecs)
    X = np.array([vecs[i] for i in ids])
    lab = np.array([clusters[i] for i in ids])
    centres = {c: X[lab == c].mean(axis=0) for c in set(lab)}
    for x, c in zip(X, lab):
        own = ((x - centres[c]) ** 2).sum()
        best = min(((x - m) ** 2).sum() for m in centres.values())
        assert own <= best * (1 + 1e-9) + 1e-12
    kw = P.cluster_keywords(spark, data_dir).collect()
    assert 0 < len(kw) <= 30 and all(r.cluster == 2 for r in kw)
    weights = [r.weight for r in kw]
    assert weights == sorted(weights, reverse=True)


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit in plain Python, independent of Spark, as a signed integer."""
    c1, c2, m = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & m

    def mix_k(k):
        return (rotl((k * c1) & m, 15) * c2) & m

    h = seed & m
    n = len(data)
    for i in range(n // 4):
        h ^= mix_k(int.from_bytes(data[4 * i:4 * i + 4], "little"))
        h = (rotl(h, 13) * 5 + 0xE6546B64) & m
    tail = data[n - n % 4:]
    k = 0
    for j, byte in enumerate(tail):
        k ^= byte << (8 * j)
    if tail:
        h ^= mix_k(k)
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & m
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & m
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_hashed_counts_and_tf_idf_against_brute_force(spark, data_dir):
    import math

    import regex

    posts = spark.read.parquet(f"{data_dir}/posts.parquet").collect()
    counts = {}
    for p in posts:
        for w in regex.findall(r"[\p{L}\p{N}]+", (p.text or "").lower()):
            key = (p.post_id, murmur3_32(w.encode("utf-8")) % 1000)
            counts[key] = counts.get(key, 0) + 1
    got = {(r.post_id, r.bucket): r["count"] for r in P.hashed_term_frequency(spark, data_dir).collect()}
    assert got == {k: float(v) for k, v in counts.items()}
    n = len(posts)
    dfreq = {}
    for (_, b) in counts:
        dfreq[b] = dfreq.get(b, 0) + 1
    weights = {(r.post_id, r.bucket): r.weight for r in P.tf_idf_weights(spark, data_dir).collect()}
    assert set(weights) == set(counts)
    for (pid, b), c in counts.items():
        assert abs(weights[(pid, b)] - c * math.log((n + 1) / (dfreq[b] + 1))) < 1e-9


def test_cluster_keywords_against_brute_force(spark, data_root):
    import math

    import regex

    data_dir = f"{data_root}/sf0.01"
    posts = spark.read.parquet(f"{data_dir}/posts.parquet").collect()
    clusters = {r.post_id: r.cluster for r in P.post_clusters(spark, data_dir).collect()}
    toks = {p.post_id: regex.findall(r"[\p{L}\p{N}]+", (p.text or "").lower()) for p in posts}
    counts = {}
    for pid, ws in toks.items():
        for w in ws:
            key = (pid, murmur3_32(w.encode("utf-8")) % 1000)
            counts[key] = counts.get(key, 0) + 1
    dfreq = {}
    for (_, b) in counts:
        dfreq[b] = dfreq.get(b, 0) + 1
    n = len(posts)
    best = {}
    for pid, ws in toks.items():
        if clusters[pid] != 2:
            continue
        for w in set(ws):
            b = murmur3_32(w.encode("utf-8")) % 1000
            wt = counts[(pid, b)] * math.log((n + 1) / (dfreq[b] + 1))
            best[w] = max(best.get(w, wt), wt)
    want = sorted(best.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:30]
    got = [(r.word, r.weight) for r in P.cluster_keywords(spark, data_dir).collect()]
    assert [w for w, _ in got] == [w for w, _ in want]
    assert all(abs(a - b) < 1e-9 for (_, a), (_, b) in zip(got, want))


def check_recommendations(spark, data_dir, **search):
    """Every row is right, and the choice is nearly as good as that of a search over all pairs; returns how good."""
    import numpy as np
    weights = {}
    for r in P.tf_idf_weights(spark, data_dir).collect():
        weights.setdefault(r.post_id, np.zeros(1000))[r.bucket] = r.weight
    weights = {i: v / np.linalg.norm(v) for i, v in weights.items() if v.any()}
    text = {r.post_id: r.text for r in spark.read.parquet(f"{data_dir}/posts.parquet").collect()}
    ids = sorted(weights)
    table = np.array([weights[i] for i in ids])
    scores = table @ table.T
    texts = np.array([hash(text[i]) for i in ids])
    scores[texts[:, None] == texts] = 0
    best = np.sort(scores, 1)[:, -5:].sum()

    rows = P.post_recommendations(spark, data_dir, **search).collect()
    at = {i: k for k, i in enumerate(ids)}
    places = {}
    for r in rows:
        assert text[r.post_id] != text[r.similar_id] and r.similarity > 0
        assert abs(r.similarity - table[at[r.post_id]] @ table[at[r.similar_id]]) < 1e-9
        places.setdefault(r.post_id, []).append((r.place, -r.similarity, r.similar_id))
    for found in places.values():
        found.sort()
        assert [p for p, *_ in found] == list(range(1, len(found) + 1)) and len(found) <= 5
        assert [f[1:] for f in found] == sorted({f[1:] for f in found})
    return sum(r.similarity for r in rows) / best


def test_recommendations(spark, data_dir):
    assert check_recommendations(spark, data_dir) > 0.999  # few posts: all are neighbours


def test_recommendations_among_few_neighbours(spark, data_root):
    # a post meets a tenth of the others in each order
    assert check_recommendations(spark, f"{data_root}/sf0.1", block=40) > 0.8


def test_hot_texts_spread_over_blocks(spark):
    from tessera.operators.similar import most_similar
    # made-up vectors, most of them equal
    rows = [(i, [(1, 1.0)] if i % 3 else [(1, 1.0), (2 + i % 7, 0.5)]) for i in range(300)] + [(1000, [(3, 0.0)]), (1001, [])]
    df = spark.createDataFrame(rows, "id long, entries array<struct<bucket: int, weight: double>>")
    got = most_similar(df, 16, block=8).collect()
    assert len(got) == 5 * 300 and all(abs(r.similarity - 1) < 1e-9 for r in got if r.id % 3)
