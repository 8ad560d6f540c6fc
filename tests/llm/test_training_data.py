"""Each operation against a plain version of it, and on nulls, empty texts, repeated rows and empty tables.

All texts are made up for the tests.
"""

import hashlib
import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import (decontamination, fingerprints, languages, quality, repeated_passages, similar_documents,
                        source_mixing, token_files, url_filter)
from strata.llm.batches import text_slices

SCHEMA = "doc_id long, text string, lang string, source string, links string, score string, word string"


def words(seed, n):
    r = random.Random(seed)
    return ["".join(r.choices("abcdefgh", k=r.randint(2, 6))) for _ in range(n)]


def table(spark, texts):
    """Documents with extra columns that bear names the operations use themselves."""
    rows = [(i, t, None if i % 5 == 4 else "ab"[i % 2], "s", "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    base = words(1, 120)
    near = base[:60] + ["changed"] + base[61:]
    long = " ".join(words(2, 30_000))
    shared = words(3, 55)
    return ([" ".join(base), " ".join(near), " ".join(base), None, "", "  \n ", "one", "Ünï ☃ 漢字 Привет мир", long, "x\x1cy <|endoftext|> it's THE_end!"]
            + [" ".join(words(10 + k, 40) + shared + words(40 + k, 40)) for k in range(3)]
            + [" ".join(words(100 + k, 80)) + "." for k in range(12)])


def ngrams(text, n=5):
    w = (text or "").lower().split()
    return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))}


def test_links_equal_all_pairs(spark, texts):
    got = {r.doc_id: r for r in similar_documents.similar_documents(table(spark, texts)).collect()}
    sets = [ngrams(t) for t in texts]
    for i, a in enumerate(sets):
        linked = [j for j, b in enumerate(sets) if j != i and len(a & b) >= 0.8 * len(a | b)]
        assert (got[i]["links"], got[i]["class_id"]) == (len(linked), min([i, *linked])), i


def test_shorter_prefixes_reach_the_recall():
    assert similar_documents.prefix_depth(20, 8, 0.8, 0.999) == 5
    assert similar_documents.prefix_depth(1, 8, 0.5, 0.999) == 1


def test_a_large_group_is_compared_in_blocks(spark, monkeypatch):
    base = words(5, 100)
    docs = table(spark, [" ".join(base + [f"end{k}"]) for k in range(30)])
    monkeypatch.setattr(similar_documents, "BLOCK", 8)
    got = similar_documents.similar_documents(docs).collect()
    assert {(r["links"], r["class_id"]) for r in got} == {(29, 0)}


def test_passages_equal_all_runs_of_fifty_words(spark, texts):
    got = {(r.doc_id, k) for r in repeated_passages.repeated_passages(table(spark, texts)).collect() for k in range(r.start, r.end)}
    runs, want = {}, set()
    split = [(t or "").lower().split() for t in texts]
    for i, w in enumerate(split):
        for j in range(len(w) - 49):
            runs.setdefault(tuple(w[j:j + 50]), []).append((i, j))
    for places in runs.values():
        if len({i for i, _ in places}) > 1:
            want |= {(i, k) for i, j in places for k in range(j, j + 50)}
    assert got == want and want


def test_passages_found_around_a_line_of_many_documents(spark):
    line = words(4, 45)
    docs = [words(1000 + k, 30) + words(5000 + k // 2, 15) + line + words(9000 + k, 30) for k in range(300)]
    got = sorted(map(tuple, repeated_passages.repeated_passages(table(spark, [" ".join(d) for d in docs])).collect()))
    assert got == [(k, 30, 90, k - k % 2) for k in range(300)]


def test_benchmark_found_despite_replaced_words(spark):
    item = words(7, 30)
    changed = [w if k % 9 != 4 else "other" for k, w in enumerate(item)]
    docs = table(spark, [" ".join(words(8, 50) + item), "A, " + "; ".join(changed).upper() + " b", " ".join(words(9, 200)), None, "", " ".join(item[:7])])
    bench = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.benchmark_overlaps(docs, bench).collect()}
    assert set(got) == {0, 1} and got[0].start == 50 and got[1].start == 1 and got[0].agreeing == 15


def test_every_accepted_pattern_of_replaced_words_is_found(spark):
    """All ways to replace words of items of 5 to 16 words, against a comparison at every place."""
    items = {n: [f"i{n}w{k}" for k in range(n)] for n in (4, 5, 8, 9, 10, 14, 15, 16)}
    texts, want = [], set()
    for n, item in items.items():
        for bad in combinations(range(n), min(3, n // 5 + (n < 15))):  # for shorter items one word more than is accepted, too
            for replaced in {bad, bad[1:]}:
                changed = ["other" if k in replaced else w for k, w in enumerate(item)]
                windows = [changed[k:k + 15] for k in range(max(1, n - 14))]
                if n >= 5 and max(sum(w != "other" for w in part) / len(part) for part in windows) >= 0.8:
                    want.add((len(texts), n))
                texts.append(" ".join(["before", *changed, "after"]))
    bench = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()] + [(None, "a b c d e f")], "item_id long, text string")
    got = decontamination.benchmark_overlaps(table(spark, [*texts, "a b c d e f"]), bench).select("doc_id", "item_id").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 455


@pytest.mark.parametrize("module, run", [(token_files, token_files.tokenized), (similar_documents, similar_documents.similar_documents)])
def test_texts_reach_python_in_small_batches(spark, texts, monkeypatch, module, run):
    sizes, stored = [], module.materialize

    def recorded(df):
        sizes.append(int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")))
        return stored(df)

    monkeypatch.setattr(module, "materialize", recorded)
    assert run(table(spark, texts)).count() == len(texts)
    assert sizes[0] <= 1024 < int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))


def test_token_files_hold_what_the_tokenizer_gives(spark, texts, tmp_path):
    import os
    name = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_files.write_token_files(table(spark, texts), str(tmp_path), name, 2)
    got = token_files.read_token_files(files, str(tmp_path)).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(name), 0
    for row, text in zip(got, texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    path = tmp_path / files.first()["file"]
    with pa.OSFile(str(path)) as file:
        seek = token_files.read_seek_table(file)
        (last,) = token_files.read_documents(file, seek, [len(seek) - 1])
    assert len(last) == seek["tokens"][-1] and last[-1] == 2


def test_fingerprints_and_edits(spark, texts):
    got = fingerprints.fingerprinted(table(spark, texts)).orderBy("doc_id").collect()
    plain = [t or "" for t in texts]
    for k, (row, text) in enumerate(zip(got, plain)):
        after, cut = plain[(k + 1) % len(plain)], len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        a, b, c = (set(fingerprints.paragraph_digests(t).tolist()) for t in (text, edited, after))
        assert row.near_edited == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
        assert row.near_next == pytest.approx(len(a & c) / len(a | c) if a | c else 1)
    assert got[0].fingerprint == got[2].fingerprint != got[1].fingerprint


def test_languages_of_mixed_and_odd_texts(spark):
    english, german = "the house of the king and the queen with that thing ", "der hund und die katze nicht mit einer schönen straße "
    learn = spark.createDataFrame([(k, t * 5, lang) for k, (t, lang) in enumerate([(english, "en"), (german, "de"), ("привет мир это русский текст ", "ru")] * 3)],
                                  "doc_id long, text string, lang string")
    model = languages.learn_languages(learn)
    got = languages.labelled_languages(table(spark, [english, german, english * 2 + german * 3, None, "123 !", "мир", ""]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["en", "de", "de", "und", "und", "ru", "und"]
    assert [s["lang"] for s in got[2].spans] == ["en", "de"] and sum(s["words"] for s in got[2].spans) == 52


def test_quality_learns_from_document_labels(spark):
    good = [" ".join(words(k, 40)) + "\n" + " ".join(words(k + 500, 40)) for k in range(80)]
    bad = [g + "\n" + "%%% $$$ &&& " * 20 for g in good]
    rows = [(k, t, int(k < 80)) for k, t in enumerate(good + bad)]
    marked = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.learn_quality(marked.where("doc_id % 4 != 0"))
    scores = dict(quality.scored_quality(marked.where("doc_id % 4 = 0"), model).collect())
    assert all((s > 0.5) == (k < 80) for k, s in scores.items())
    kept = quality.accepted_documents(marked, model)
    assert kept.columns == marked.columns and kept.where("doc_id >= 80").count() == 0


def test_raked_weights_meet_the_targets(spark):
    cells = spark.createDataFrame([("a", "x", 10), ("a", "y", 50), ("b", "x", 30), ("b", "y", 10)], "source string, lang string, tokens long")
    share = lambda *pairs: spark.createDataFrame(pairs, "value string, share double")
    got = source_mixing.raked_cells(cells, {"source": share(("a", 0.5), ("b", 0.5)), "lang": share(("x", 0.3), ("y", 0.7))}).toPandas()
    assert got.groupby("source").weight.sum().tolist() == pytest.approx([50, 50], rel=1e-3)
    assert got.groupby("lang").weight.sum().tolist() == pytest.approx([30, 70], rel=1e-3)


def test_a_rare_source_does_not_thin_out_the_others(spark):
    rows = [(k, "word " * 50, "en" if k % 3 else "de", "ab"[k % 4 == 0]) for k in range(4000)]
    docs = spark.createDataFrame([*rows, (4000, "word " * 10, "en", "new")], "doc_id long, text string, lang string, source string")
    got = source_mixing.mixed_sample(docs, kept=0.8).toPandas()
    assert got.probability.max() <= 1 and got.probability[got.source == "new"].tolist() == pytest.approx([1])
    assert got.probability.mean() == pytest.approx(0.8, abs=0.001)
    a, b = (got.probability[got.source == s].sum() for s in "ab")
    assert a / b == pytest.approx(3 ** 0.8, rel=0.001)


def test_sampling_keeps_every_row_and_repeats_its_choice(spark, texts):
    docs = table(spark, texts)
    got = source_mixing.mixed_sample(docs.unionByName(docs))
    assert got.count() == 2 * len(texts) and got.select("doc_id", "sampled", "probability").distinct().count() == len(texts)
    assert set(docs.columns) < set(got.columns)


def test_sampling_keeps_columns_of_any_name(spark, texts):
    docs = table(spark, texts)
    extra = docs.withColumns({name: F.lit(7) for name in ("_source", "_factor", "__lang", "weight", "tokens")})
    got = source_mixing.mixed_sample(extra)
    assert got.columns == [*extra.columns, "topic", "probability", "sampled"]
    assert got.where("_source = 7 and _factor = 7 and __lang = 7 and weight = 7 and tokens = 7").count() == len(texts)
    wanted = source_mixing.mixed_sample(docs).select("doc_id", "sampled").collect()
    assert sorted(map(tuple, got.select("doc_id", "sampled").collect())) == sorted(map(tuple, wanted))


def test_url_rules_and_templates(spark):
    urls = ["http://A.Example.NET/en/1", "https://b.net/x?y", "http://c.example.com/de/1#a", "http://org/fr/", "http://x.org/en/1", "no scheme", None,
            "http://evilnet/", "http://b.net?x"] + [f"http://casino.example.com/en/{k}" for k in range(9)]
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judged_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()]
    assert got[:9] == [("a.example.net", "/en/1", "example.net/en/", "allow"), ("b.net", "/x", "net/", "block"),
                       ("c.example.com", "/de/1", "example.com/de/", "block"), ("org", "/fr/", "org/fr/", "allow"),
                       ("x.org", "/en/1", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("evilnet", "/", None, "allow"), ("b.net", "", None, "allow")]
    assert {g[3] for g in got[9:]} == {"block"}


def test_a_host_is_blocked_only_where_its_pages_are_junk(spark):
    """Made-up pages that differ at the sixth path segment; the last of each kind has no text of its own."""
    junk, good = "<p>a | b | c | d <i>|</i></p>", "<p>It's - mostly - plain text, with only a few marks in it, as one would expect.</p>"
    page = lambda k, kind: f"http://a.example.com/one/two/2024/01/{k}/{kind}/{k * 7}"
    rows = [(page(k, kind), None if k == 39 else html) for k in range(40) for kind, html in (("offers", junk), ("news", good))]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
    learned = url_filter.judged_urls(pages, bad=url_filter.junk_page(F.col("html"))).orderBy("page_id").collect()
    assert [r.verdict for r in learned] == ["block", "allow"] * 40
    assert {r.template for r in learned} == {"one/two/*/*/*/offers/*", "one/two/*/*/*/news/*"}
    assert {r.verdict for r in url_filter.judged_urls(pages).collect()} == {"allow"}
    marks = spark.createDataFrame([(None,), ("",), ("<br>",), ("||| a",), ("one two",)], "html string").select(url_filter.junk_page(F.col("html")))
    assert [r[0] for r in marks.collect()] == [None, None, None, 1, 0]


def test_small_hosts_with_only_bad_pages_are_blocked(spark):
    urls = [f"http://pills.example.com/en/{k}" for k in range(2)] + [f"http://a.example.net/en/{k}" for k in range(50)] + ["http://b.example.com/en/1"]
    got = url_filter.judged_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [r.verdict for r in got] == ["block"] * 2 + ["allow"] * 51


def test_slices_of_long_texts_keep_all_rows():
    batch = pa.RecordBatch.from_arrays([pa.array([None if k % 7 == 0 else "a" * k for k in range(100)])], ["text"])
    slices = list(text_slices([batch, batch.slice(0, 0)], 0, rows=10, size=100))
    assert pa.Table.from_batches(slices) == pa.Table.from_batches([batch])
    assert max(s.num_rows for s in slices) <= 10 and len(slices) > 40


def test_words_with_marks_take_the_ids_of_the_whole_text():
    import os
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        own = token_files.WordTokenizer(file.read())
    r = random.Random(1)
    odd = ["".join(r.choices("aB'sTé, .!1_~`İßǺǄ़क़̇", k=60)) for _ in range(3000)] + ["it's It'S word's' 's' S'"]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert [np.frombuffer(b, "<u4").tolist() for b in own.encode(odd)] == [plain.encode(t, add_special_tokens=False).ids for t in odd]


def test_picked_ids_are_those_with_the_smallest_hashes(spark):
    from strata.llm.picked import picked_ids
    rows = spark.range(50_000).withColumnRenamed("id", "doc_id")
    got = {r[0] for r in picked_ids(rows, 100).collect()}
    assert got == {r[0] for r in rows.orderBy(F.xxhash64("doc_id")).limit(100).collect()}
    assert picked_ids(rows.limit(7), 100).count() == 7 and picked_ids(rows.limit(0), 100).count() == 0


@pytest.mark.parametrize("count", [1, 5, 128, 200])
def test_best_path_equals_trying_every_language_at_every_word(count):
    random_scores = np.random.default_rng(count).normal(size=(40, count)).astype(np.float32)
    owner = np.repeat([0, 2, 3], [25, 14, 1])
    got = languages.best_path(random_scores, owner, 4, 1.5)
    for text in (0, 2, 3):
        rows = random_scores[owner == text]
        total = np.zeros(count)
        for row in rows:  # the best total of a path that ends in each language
            total = np.maximum(total, total.max() - 1.5) + row
        path = got[owner == text].astype(int)
        reached = rows[np.arange(len(rows)), path].sum() - 1.5 * np.count_nonzero(np.diff(path))
        assert path.min() >= 0 and reached == pytest.approx(total.max(), abs=1e-3)
