"""Token counts, token alignment and ranked search against plain versions of them.

All texts are made up for the tests.
"""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strata.llm import ranked_search, token_alignment, token_counts
from strata.llm.pretokens import Remembered, parts_of

SCHEMA = "doc_id long, text string, row string, part string, links string, terms string, score string, query string"
ODD = [None, "", " ", "\n", "  two  spaces ", " \n a\r\n\r\nb \n", "tab\t and  more　  x", "a\0b \0 c", "x\x1c y\x1f\x1fz", "it's <|endoftext|> <s></s> <unk> <0x0A> end",
       "▁ under▁line", "漢字かな交じり文 привет 👩‍👩‍👧 é", "!?!\n!?!  1234567 12,5\n\n\n", "a" * 3000, "same words here", "same words here"]


def words(seed, n):
    r = random.Random(seed)
    return ["".join(r.choices("abcdefghiklmnorstu", k=r.randint(1, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    r = random.Random(3)
    mixed = ["".join(r.choices("ab .,'\n\t é1 ", k=200)) for _ in range(30)]
    return [*ODD, *mixed, *(" ".join(words(k, 60)) + "." for k in range(20)), " ".join(words(99, 40_000))]


def table(spark, texts):
    """Documents with extra columns that bear names the operations use themselves."""
    return spark.createDataFrame([(i, t, *"abcdef") for i, t in enumerate(texts)], SCHEMA)


def test_parts_give_the_text_again_and_tokenizers_cut_there(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in filter(None, texts):
        parts = parts_of(text)
        assert "".join(parts) == text and all(parts)
        assert sum((tokenizer.encode(p).ids for p in parts), []) == tokenizer.encode(text).ids


def test_words_in_use_are_learned_once():
    learned = []
    store = Remembered(lambda ws: [learned.append(w) or len(w) for w in ws], 3)
    for k in range(20):
        known = store.of({"common", f"rare{k}"})
        assert (known["common"], known[f"rare{k}"]) == (6, len(f"rare{k}"))
    assert Counter(learned)["common"] == 1 and len(learned) == 21


@pytest.mark.parametrize("frequent", [0, 20, 250_000])
def test_token_counts_equal_encoding_whole_texts(spark, texts, monkeypatch, frequent):
    monkeypatch.setattr(token_counts, "FREQUENT", frequent)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = sorted(map(tuple, token_counts.token_counts(table(spark, texts)).collect()))
    assert got == [(k, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for k, t in enumerate(texts)]


def groups_of(text, left, right):
    """Ids of both tokenizers between the byte offsets where tokens of both end, by walking along the text."""
    if not text:
        return []
    byte = token_alignment._byte_of_char()
    a = [(i, len(left.id_to_token(i))) for i in left.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, 1 if right.is_byte(i) else len(right.id_to_piece(i).replace("▁", " ").encode())) for i in right.encode(text)]
    left_bytes = bytes(byte[c] for i, _ in a for c in left.id_to_token(i))
    right_bytes = b"".join(bytes([int(right.id_to_piece(i)[3:-1], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode() for i, _ in b)
    if not left_bytes == right_bytes == (" " + text).encode():
        return []
    a_ends, b_ends = np.cumsum([n for _, n in a]).tolist(), np.cumsum([n for _, n in b]).tolist()
    groups, begin = [], 0
    for end in sorted(set(a_ends) & set(b_ends)):
        groups.append([[i for (i, _), e in zip(side, ends) if begin < e <= end] for side, ends in ((a, a_ends), (b, b_ends))])
        begin = end
    return groups


def test_alignment_equals_a_walk_along_the_text(spark, texts):
    texts = texts[:-1]
    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    want = [groups_of(t, left, right) for t in texts]
    counts = Counter((a[-1], b[-1]) for gs in want for a, b in gs)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    aligned = token_alignment.aligned_tokens(table(spark, texts)).cache()
    got = token_alignment.link_statistics(aligned, right.get_piece_size()).orderBy("doc_id").collect()
    assert sum(not gs for gs in want) < 10
    for row, gs in zip(got, want):
        pairs = [(a[-1], b[-1]) for a, b in gs]
        assert row.groups == ";".join("|".join(",".join(map(str, side)) for side in g) for g in gs), texts[row.doc_id]
        assert (row.n_a, row.n_b, row.n_links) == (sum(len(a) for a, _ in gs), sum(len(b) for _, b in gs), len(gs))
        assert (row.n_best, row.count_sum) == (sum(counts[p] == most[p[1]] for p in pairs), sum(counts[p] for p in pairs))


def test_doubled_steps_find_the_last_token_of_long_groups():
    left = np.arange(1, 2001) * 2 - 1  # tokens of both sides overlap in a chain and end together only at the end
    left[-1] = 4000
    right = np.arange(1, 2001) * 2
    a, b = token_alignment.last_of_group(left, right)
    assert set(a.tolist()) == set(b.tolist()) == {1999}


def ranking(texts, queries, top):
    """Scores of all documents for all queries by plain counting."""
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    split = [Counter(pattern.findall((t or "").translate(lower))) for t in texts]
    total, lengths = sum(map(bool, split)), [sum(c.values()) for c in split]
    holding = Counter(w for c in split for w in c)
    weight = lambda w: math.floor(1000 * math.log((2 * total + 2) / (2 * holding[w] + 1)))
    result = []
    for item_id, text in queries:
        scores = []
        for k, c in enumerate(split):
            m = 75 + 25 * lengths[k] * total // sum(lengths)
            score = sum(weight(w) * (1_000_000_000 * c[w] // (1000 * c[w] + 12 * m)) for w in pattern.findall((text or "").translate(lower)))
            if score > 0:
                scores.append((-score, k))
        result += [(item_id, rank, k, -s) for rank, (s, k) in enumerate(sorted(scores)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("width", [4, 1024])
def test_ranked_search_equals_scoring_every_document(spark, texts, monkeypatch, width):
    monkeypatch.setattr(ranked_search, "WIDTH", width)
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 60)
    many = [*texts, *(" ".join(random.Random(k).choices(words(7, 50), k=30)) for k in range(300)), *["b a a"] * 30]
    queries = [(1, "a b A É"), (2, None), (3, "nothing-of-this-kind"), (4, " ".join(words(7, 12)) + " a"), (5, "SAME words, same"), (6, "b"), (6, "1 é")]
    got = ranked_search.ranked_search(table(spark, many), spark.createDataFrame([*queries, queries[0]], "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == ranking(many, queries, 20)


def test_empty_tables_give_empty_results(spark):
    docs, items = table(spark, []), spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    aligned = token_alignment.aligned_tokens(docs)
    for result in (token_counts.token_counts(docs), token_alignment.link_statistics(aligned, 9), ranked_search.ranked_search(docs, some),
                   ranked_search.ranked_search(table(spark, ["a"]), items)):
        assert result.count() == 0
