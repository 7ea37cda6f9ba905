"""Token counts against a search for the best pieces of each word alone."""

from __future__ import annotations

import os
import random

from ticksmith.llm import token_counts
from tests.conftest import sf_dir

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain_best(text: str, scores: dict[str, float]) -> float:
    best = [0.0]
    for end in range(1, len(text) + 1):
        best.append(max(best[start] + scores.get(text[start:end], -1e9) for start in range(end)))
    return best[-1]


def test_shared_trie_gives_each_word_its_own_best_cut():
    rng = random.Random(4)
    letters = "abc▁"
    scores = {c: -9.0 - rng.random() for c in letters} | {
        "".join(rng.choice(letters) for _ in range(rng.randint(2, 4))): -rng.uniform(1, 12) for _ in range(60)}
    counts = token_counts.UnigramCounts(scores)
    words = {"".join(rng.choice("abc") for _ in range(rng.randint(1, 12))).encode() for _ in range(400)}
    counts.learn(words)
    for word in words:  # equal scores for all pieces make the best score tell the count
        assert 1 <= counts[word] <= len(word) + 1
    even = token_counts.UnigramCounts(dict.fromkeys(scores, -1.0))
    even.learn(words)
    for word in words:
        assert even[word] == -plain_best("▁" + word.decode(), dict.fromkeys(scores, -1.0))


def test_counts_of_documents(spark):
    documents = spark.read.parquet(sf_dir("odd") + "/documents.parquet")
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(documents, MODEL).collect()}
    counts = token_counts.UnigramCounts.of(MODEL)
    for row in documents.collect():
        words = (row.text or "").encode().split()
        counts.learn(set(words))
        assert found[row.doc_id] == (len(words), sum(counts[w] for w in words))


def test_odd_texts(spark):
    rows = [(None, None), (1, ""), (1, " \n"), (2, "😀 日 a"), (3, "x" * 3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in token_counts.count_tokens(table, MODEL).collect()]
    assert found[:3] == [(None, 0, 0), (1, 0, 0), (1, 0, 0)] and found[3][1] == 3 and 0 < found[4][2] <= 3001
    assert token_counts.count_tokens(table.limit(0), MODEL).count() == 0
